"""DataFrame -> DataFrame operators: cleansing, KPIs and analytics."""
