"""Test that the demand model's training data is materialised once and reused during fitting."""

from anaquel.learning import demand, jobs
from anaquel.learning.training import train_regression
from tests.support import executed_plan_nodes


def test_training_does_not_recompute_joins(spark, odd_dir, root, monkeypatch):
    exchange_counts = []

    def spy_train_regression(train_df, *args):
        node_types = ("Exchange", "BroadcastExchange")
        exchange_counts.append(
            sum(
                len(executed_plan_nodes(train_df, node_type))
                for node_type in node_types
            )
        )
        return train_regression(train_df, *args)

    monkeypatch.setattr(demand, "train_regression", spy_train_regression)
    assert not jobs.demand_forecast(spark, odd_dir, root).isEmpty()
    assert exchange_counts == [0]
