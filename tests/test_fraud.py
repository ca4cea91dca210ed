import json
from datetime import timedelta
from random import Random

from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    reference_rows,
    roc_auc,
    collect_rows,
    table,
    utc,
)
from tillhouse.dataset import event_topic
from tillhouse.sources.topics import MESSAGE_SCHEMA, FolderTopic
from tillhouse.streaming.fraud import FraudScores


def make_purchase_message(
    offset: int, hours: float, customer_id: int, amount: float
) -> tuple:
    event = {
        "eventType": "purchase",
        "customerId": str(customer_id),
        "totalAmount": amount,
    }
    return (
        offset,
        0,
        utc("2024-05-01") + timedelta(hours=hours),
        json.dumps(event).encode(),
    )


def score(spark, folder, *batches: list[tuple]) -> FraudScores:
    topic = FolderTopic(str(folder / "topic"))
    job = FraudScores(spark, str(folder / "job"))
    for batch in batches:
        table(spark, MESSAGE_SCHEMA, batch).write.parquet(topic.path, mode="append")
        job.catch_up(topic.stream(spark))
    return job


def test_spike_on_low_spend_account_scores_above_routine_high_spend(spark, tmp_path):
    # The customers and fraudulent purchases are synthetic.
    rng = Random(0)
    typical_amounts = [10 + 12 * customer_id for customer_id in range(40)]
    legitimate = [
        make_purchase_message(
            n,
            n / 2 + rng.random(),
            n % 40,
            typical_amounts[n % 40] * rng.uniform(0.7, 1.4),
        )
        for n in range(800)
    ]
    fraudulent = [
        make_purchase_message(1000 + n, 390 + n / 100, n % 4, 400.0) for n in range(12)
    ]
    job = score(spark, tmp_path, legitimate[:400], legitimate[400:] + fraudulent)
    scores = job.result().filter("message_offset >= 400").collect()
    assert roc_auc([(row.score, row.message_offset >= 1000) for row in scores]) > 0.99
    alert_offsets = {row.message_offset for row in scores if row.alert}
    assert alert_offsets == {offset for offset, *_ in fraudulent}


def test_model_adapts_to_price_drift(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(FraudScores, "MEMORY_HOURS", 50)
    low_priced = [make_purchase_message(n, n, n, 10.0) for n in range(100)]
    high_priced = [make_purchase_message(n, n, n, 1000.0) for n in range(100, 202)]
    job = score(
        spark,
        tmp_path,
        low_priced + high_priced[:1],
        high_priced[1:-1],
        high_priced[-1:],
    )
    scores = dict(collect_rows(job.result().select("message_offset", "score")))
    assert scores[100] > 0.99
    assert scores[201] < 0.1


def test_state_and_scores_are_independent_of_later_purchases_and_batch_boundaries(
    spark, tmp_path
):
    purchases = [make_purchase_message(n, n, n % 3, 5.0 * n) for n in range(60)]
    single_batch_job = score(spark, tmp_path / "whole", purchases)
    multi_batch_job = score(spark, tmp_path / "cut", purchases[:40], purchases[40:])
    assert_same_rows(
        multi_batch_job.habits.read(), collect_rows(single_batch_job.habits.read())
    )
    assert_same_rows(multi_batch_job.result(), collect_rows(single_batch_job.result()))
    assert (
        single_batch_job.result().filter("score > 0 AND message_offset < 40").count()
        == 20
    )


def test_every_purchase_in_fraud_burst_triggers_alert(spark, tmp_path):
    # The purchases are synthetic.
    baseline = [make_purchase_message(n, n, n, 10.0 + n % 5) for n in range(200)]
    fraud_burst = [
        make_purchase_message(n, 200 + n / 1000, n, 5000.0) for n in range(200, 240)
    ]
    alerts_df = score(spark, tmp_path, baseline + fraud_burst).result().filter("alert")
    assert_same_rows(
        alerts_df.select("message_offset"), [(n,) for n in range(200, 240)]
    )


def test_every_purchase_is_scored_once_despite_missing_fields(spark, awkward, tmp_path):
    scores_df = (
        FraudScores(spark, str(tmp_path))
        .catch_up(event_topic(awkward).stream(spark))
        .result()
    )
    purchases_sql = (
        "SELECT partition_id, message_offset FROM messages WHERE eventType = 'purchase'"
    )
    assert_same_rows(
        scores_df.filter(col("score").between(0, 1)).select(*FraudScores.keys),
        reference_rows(awkward, purchases_sql),
    )
