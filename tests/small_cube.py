"""A synthetic chart of accounts and a fact row builder for tests."""

from datetime import datetime

# (member, parent, name): account 6 has two parents, Current and Assets.
ACCOUNT_TREE = [
    (1, -2, "Root"),
    (2, 1, "Statements"),
    (3, 2, "BS"),
    (4, 3, "Assets"),
    (5, 4, "Current"),
    (6, 5, "1000"),
    (6, 4, "1000"),
    (7, 3, "Liab_and_Equity"),
    (8, 7, "2000"),
    (10, 2, "IS"),
    (11, 10, "4000"),
    (12, 10, "5000"),
]
EDGES = [
    {
        "dimension_type": "Account",
        "child_id": member,
        "parent_id": parent,
        "child_name": name,
    }
    | {"ingested_at": datetime(2026, 8, 1)}
    for member, parent, name in ACCOUNT_TREE
]


def fact(account, period, amount, **overrides):
    defaults = {"entity_id": 1, "scenario_id": 1, "currency": "USD"}
    defaults |= {"flow_name": "EndBalLoad", "data_type_name": "Ledger"}
    return (
        {"account_id": account, "time_period": period, "amount": float(amount)}
        | defaults
        | overrides
    )
