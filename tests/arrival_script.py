"""A three-batch arrival script of made-up accounts and transactions.

It covers a resend, a late account, an unknown account, a NULL account id, a
renamed account that must not revive an older record, and a transaction far behind
the watermark.
"""

from datetime import datetime, timedelta

from helpers import acct, payload, txn

DAY = "2024-01-01"
T0 = datetime(2024, 1, 1, 12, 0, 0)

ACCOUNT_BATCHES = [
    [acct("a1", "First")],
    [acct("a2", "Second")],
    [acct("a1", "Renamed"), acct("a4", "Unused"), acct(None, "Keyless")],
]

TXN_BATCHES = [
    [
        txn("t1", "a1", "Deposit", 50.00, "Completed", f"{DAY} 10:00:00"),
        txn("t2", "a2", "Withdrawal", 2000.00, "Pending", f"{DAY} 10:00:01"),
        txn("t3", "a9", "Transfer", 10.00, "Failed", f"{DAY} 10:00:02"),
        txn("t4", None, "Deposit", 1000.00, "Completed", f"{DAY} 10:00:03"),
        txn("t5", "a1", "Withdrawal", 70.00, "Pending", f"{DAY} 10:00:04"),
    ],
    [
        txn("t6", "a1", "Deposit", 1000.01, "Completed", f"{DAY} 10:05:00"),
        txn("t5", "a2", "Withdrawal", 70.00, "Failed", f"{DAY} 10:00:04"),
    ],
    [
        txn("t7", "a2", "Withdrawal", 9000.00, "Failed", f"{DAY} 09:00:00"),
        txn("t1", "a1", "Deposit", 50.00, "Completed", f"{DAY} 10:00:00"),
    ],
]

NAMES_AFTER = [
    {"t1": "First", "t2": None, "t3": None, "t4": None, "t5": "First"},
    {"t1": "First", "t2": "Second", "t3": None, "t4": None, "t5": "Second", "t6": "First"},
    {"t1": "Renamed", "t2": "Second", "t3": None, "t4": None, "t5": "Second", "t6": "Renamed", "t7": "Second"},
]
FINAL_SCORES = {"t1": 0, "t2": 50, "t3": 25, "t4": 0, "t5": 45, "t6": 30, "t7": 75}


def batch_rows(batch: int):
    """(txn rows, account rows) of one batch. Broker times follow the batches; within a
    batch, the i-th account record lands one second after the i-th transaction record."""
    seq_t = sum(len(b) for b in TXN_BATCHES[:batch])
    seq_a = sum(len(b) for b in ACCOUNT_BATCHES[:batch])
    start = T0 + timedelta(seconds=100 * batch)
    txns = [
        ("bank_transactions", 0, seq_t + i, start + timedelta(seconds=10 * i), payload(p))
        for i, p in enumerate(TXN_BATCHES[batch])
    ]
    accts = [
        ("accounts", 0, seq_a + i, start + timedelta(seconds=10 * i + 1), payload(p))
        for i, p in enumerate(ACCOUNT_BATCHES[batch])
    ]
    return txns, accts
