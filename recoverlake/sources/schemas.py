"""Declared schemas and value domains of the six raw collections feeds."""

from __future__ import annotations

#: The six raw tables in load order.
TABLES = ["debtors", "accounts", "collection_activities", "ptps", "payments", "settlements"]

#: Tables that the silver layer cleanses (debtors pass through unchanged).
CLEANSED_TABLES = ["accounts", "collection_activities", "ptps", "payments", "settlements"]

#: Declared raw columns and their types, in declared order.
RAW_SCHEMAS = {
    "debtors": [
        ("debtor_id", "string"), ("region", "string"), ("age_band", "string"),
        ("employment_status", "string"),
    ],
    "accounts": [
        ("account_id", "string"), ("debtor_id", "string"), ("original_creditor", "string"),
        ("original_balance", "double"), ("current_balance", "double"),
        ("placement_date", "date"), ("days_overdue", "int"), ("debt_age_bucket", "string"),
        ("status", "string"), ("assigned_agent", "string"),
    ],
    "collection_activities": [
        ("activity_id", "string"), ("account_id", "string"), ("agent_id", "string"),
        ("activity_date", "date"), ("channel", "string"), ("outcome", "string"),
        ("logged_ts", "timestamp"), ("notes", "string"),
    ],
    "ptps": [
        ("ptp_id", "string"), ("account_id", "string"), ("created_date", "date"),
        ("promised_date", "date"), ("promised_amount", "double"), ("status", "string"),
    ],
    "payments": [
        ("payment_id", "string"), ("account_id", "string"), ("payment_date", "date"),
        ("amount", "double"), ("payment_method", "string"), ("received_ts", "timestamp"),
    ],
    "settlements": [
        ("settlement_id", "string"), ("account_id", "string"), ("original_balance", "double"),
        ("settled_amount", "double"), ("discount_pct", "double"), ("settlement_date", "date"),
        ("approved_by", "string"),
    ],
}

#: Amount column that must be above zero for a row to be clean.
AMOUNT_COLUMNS = {
    "accounts": "original_balance",
    "ptps": "promised_amount",
    "payments": "amount",
    "settlements": "settled_amount",
}

#: Amounts that a sound feed never sends at or below zero.
POSITIVE_COLUMNS = {
    "accounts": ["original_balance"],
    "ptps": ["promised_amount"],
    "payments": ["amount"],
    "settlements": ["original_balance", "settled_amount"],
}

#: Money columns, cast to decimal(18,2) in silver.
MONEY_COLUMNS = {
    "accounts": ["original_balance", "current_balance"],
    "ptps": ["promised_amount"],
    "payments": ["amount"],
    "settlements": ["original_balance", "settled_amount"],
}

#: The date column that dates a child row.
DATE_COLUMNS = {
    "collection_activities": "activity_date",
    "ptps": "created_date",
    "payments": "payment_date",
    "settlements": "settlement_date",
}

#: Documented values of the enumerated columns, compared exactly.
DOMAINS = {
    ("accounts", "debt_age_bucket"): ["0-30", "31-60", "61-90", "91-180", "181-365", "365+"],
    ("ptps", "status"): ["kept", "broken", "pending"],
    ("collection_activities", "channel"): ["call", "sms", "email", "whatsapp"],
    ("collection_activities", "outcome"): [
        "no_answer", "promise_to_pay", "dispute", "refused_to_pay", "wrong_number",
        "payment_made", "call_back_requested", "voicemail",
    ],
}


def ddl(table: str) -> str:
    """The declared schema of a raw table as a DDL string."""
    return ", ".join(f"{name} {typ}" for name, typ in RAW_SCHEMAS[table])
