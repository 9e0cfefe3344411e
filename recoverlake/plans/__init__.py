"""Query plans over a folder of raw tables, and the layered refresh jobs."""
