from decimal import Decimal

import brute
from helpers import log_frame, log_rows
from pyspark.sql import functions as F

from ledgerlight.functions.decode import MONEY, to_event_time, to_money
from ledgerlight.operators.versions import decoded_accounts, decoded_transactions, ok_records

# Made-up payloads covering each decoding rule, including broken ones.
TXN_PAYLOADS = [
    b'{"transaction_id": "t1", "account_id": "a1", "transaction_type": "Deposit", "amount": 12.5, "currency": "USD", "transaction_status": "Pending", "datetime_occured": "2024-01-01 10:00:00"}',
    b'{"transaction_id": "t2", "account_id": null, "transaction_type": "Withdrawal", "amount": "1,234.50", "currency": "EUR", "transaction_status": "Failed", "datetime_occured": "2024-01-01 10:00:01.123456"}',
    b'{"transaction_id": "t3", "amount": 1000.005, "datetime_occured": "2024-01-01 10:00:02", "channel": "web"}',
    b'{"transaction_id": "t4", "amount": 1000.004, "datetime_occured": "2024-01-01 10:00:03"}',
    b'{"transaction_id": "t5", "amount": 1e14, "datetime_occured": "2024-01-01 10:00:04"}',
    b'{"transaction_id": "t6", "amount": 5, "datetime_occured": "2024-01-01T10:00:05"}',
    b'{"transaction_id": "t7", "amount": 5}',
    b'{"transaction_id": null, "amount": 5, "datetime_occured": "2024-01-01 10:00:07"}',
    b'{"transaction_id": "t9", "amount": "abc", "datetime_occured": "2024-01-01 10:00:08"}',
    b'{"transaction_id": "t10", "account_id": "a1", "amount',
    b"",
    None,
    b'[1, 2]',
    b'{"transaction_id": "t14", "transaction_type": "Dep\xff\xfeosit", "amount": -5000, "datetime_occured": "2024-01-01 10:00:09"}',
    b'{"transaction_id": "t15", "amount": 7, "transaction_type": 7, "datetime_occured": "2024-02-30 10:00:00"}',
    b'{"transaction_id": "t16", "amount": 7, "datetime_occured": "2024-01-01 10:00:10.5"}',
]


def test_transaction_payloads_match_rules(spark):
    rows = log_rows("bank_transactions", TXN_PAYLOADS)
    got = {
        (r.msg_offset): r
        for r in decoded_transactions(log_frame(spark, rows + rows[:3])).collect()
    }
    assert len(got) == len(TXN_PAYLOADS)
    for i, value in enumerate(TXN_PAYLOADS):
        status, fields = brute.decode_txn(value)
        row = got[i]
        assert row.status == status, (i, value, row)
        for name, want in fields.items():
            have = getattr(row, name)
            if name == "datetime_occured" and have is not None:
                have = brute.utc(have)
            assert have == want, (i, name, have, want)


def test_specific_transaction_cases(spark):
    rows = log_rows("bank_transactions", TXN_PAYLOADS)
    got = {r.msg_offset: r for r in decoded_transactions(log_frame(spark, rows)).collect()}
    assert got[1].amount == Decimal("1234.50")
    assert brute.utc(got[1].datetime_occured).microsecond == 123000
    assert got[2].amount == Decimal("1000.01") and got[2].status == "ok"
    assert got[3].amount == Decimal("1000.00")
    assert got[4].status == "bad_field" and got[4].amount is None
    assert got[5].status == "bad_field"
    assert got[6].status == "missing_key"
    assert got[7].status == "missing_key"
    assert got[8].status == "bad_field"
    assert got[9].status == "malformed"
    assert got[10].status == "empty" and got[11].status == "empty"
    assert got[12].status == "malformed"
    assert got[13].status == "ok" and got[13].transaction_type == "Dep��osit"
    assert got[13].amount == Decimal("-5000.00")
    assert got[14].status == "bad_field" and got[14].transaction_type == "7"
    assert brute.utc(got[15].datetime_occured).microsecond == 500000


ACCOUNT_PAYLOADS = [
    b'{"account_id": "a1", "account_name": "  Ann  ", "email": "ANN@X.COM", "account_type": "Personal", "balance": 10.5, "created_at": "2024-01-01 00:00:00"}',
    b'{"account_id": "a2", "account_name": "Bo", "balance": "x"}',
    b'{"account_name": "Cy", "balance": 1}',
    b'{"account_id": null}',
    b'{"account_id": "a5", "account_name": "E\\u0301va", "balance": 99999999999999}',
    b"not json",
]


def test_account_payloads_match_rules(spark):
    rows = log_rows("accounts", ACCOUNT_PAYLOADS)
    got = {r.msg_offset: r for r in decoded_accounts(log_frame(spark, rows)).collect()}
    for i, value in enumerate(ACCOUNT_PAYLOADS):
        status, fields = brute.decode_acct(value)
        assert got[i].status == status, (i, got[i])
        for name, want in fields.items():
            assert getattr(got[i], name) == want
    assert got[0].account_name == "  Ann  " and got[0].email == "ANN@X.COM"
    assert got[4].account_name == "Éva" and got[4].status == "bad_field"


def test_decode_matches_brute_force_on_odd_tables(spark, data_dir):
    """The odd tables carry nulls, copies and every payload fault."""
    import duckdb

    from ledgerlight.sources.topics import read_log

    con = duckdb.connect()
    for name, decode, rule in (
        ("txn_feed", decoded_transactions, brute.decode_txn),
        ("account_feed", decoded_accounts, brute.decode_acct),
    ):
        path = f"{data_dir}/odd/{name}.parquet"
        rows = con.execute(f"select msg_partition, msg_offset, value from '{path}'").fetchall()
        want = {(p, o): rule(v) for p, o, v in rows}
        got = decode(read_log(spark, path)).collect()
        assert len(got) == len(want)
        for r in got:
            status, fields = want[(r.msg_partition, r.msg_offset)]
            assert r.status == status, (r, status)
            for field, value in fields.items():
                have = getattr(r, field)
                if field == "datetime_occured" and have is not None:
                    have = brute.utc(have)
                assert have == value, (field, have, value)


def test_each_field_is_converted_once(spark):
    """A filter on the status and the fields it lets through read the same parsed payload."""
    log = log_frame(spark, log_rows("bank_transactions", TXN_PAYLOADS))
    for decoded in (decoded_transactions(log), decoded_accounts(log)):
        plan = ok_records(decoded)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json(ArrayType") == 1
        assert plan.count("(0|[1-9][0-9]*)") == 1


def test_payloads_are_parsed_in_compiled_projections(spark):
    for decoded in (decoded_transactions(log_frame(spark, [])), decoded_accounts(log_frame(spark, []))):
        plan = decoded._jdf.queryExecution().optimizedPlan().toString().splitlines()
        assert any("from_json" in line for line in plan)
        assert not [line for line in plan if "Generate" in line and "from_json" in line]


def test_usual_amounts_and_times_equal_the_general_way(spark):
    texts = ["0", "-0", "-0.5", "12.3", "12.34", "12345678901.99", "123456789012.99", "007", "1.005", "1,234.50", "+1", ".5", "5.", "1\n", ""]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    got = [r.money for r in rows.select(to_money(F.col("text"), F.lit(None).cast(MONEY)).alias("money")).collect()]
    known = ["0", "0", "-0.50", "12.30", "12.34", "12345678901.99", "123456789012.99", None, "1.01", "1234.50", None, None, None, "1", None]
    assert got == [None if k is None else Decimal(k) for k in known]
    times = spark.createDataFrame([("2026-03-01 10:00:00",), ("2026-03-01 10:00:00.5",), ("2026-02-30 10:00:00",), ("2026-03-01T10:00:00",)], "text string")
    got = [r.at for r in times.select(F.unix_millis(to_event_time(F.col("text"))).alias("at")).collect()]
    assert got == [1772359200000, 1772359200500, None, None]
