from ledgerlight.operators.attribution import attribution
from ledgerlight.operators.versions import decoded_accounts, decoded_transactions
from ledgerlight.sources.generate import generate_accounts, generate_transactions


def test_generated_rows_do_not_depend_on_partitioning(spark):
    a = sorted(generate_accounts(spark, 500, seed=7).collect())
    b = sorted(generate_accounts(spark, 500, seed=7).repartition(13).collect())
    assert a == b
    t1 = sorted(generate_transactions(spark, 2000, 500, seed=7).collect())
    t2 = sorted(generate_transactions(spark, 2000, 500, seed=7).coalesce(1).collect())
    assert t1 == t2
    assert sorted(generate_accounts(spark, 500, seed=8).collect()) != a
