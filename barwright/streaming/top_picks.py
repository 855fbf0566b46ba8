"""Daily top-k buy signals over a stream of predictions that may be rescored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwright.functions.columns import aggregate
from barwright.functions.dates import (
    DAY_SECONDS,
    MINUTE_SECONDS,
    interval_start,
    utc_date,
)
from barwright.operators.ordering import top_k
from barwright.reports.rankings import get_ranking_order
from barwright.sources.bars import BAR_KEY
from barwright.sources.predictions import (
    BUY_THRESHOLD,
    buy_signal_expr,
    build_prediction_panel,
)
from barwright.sources.store import Table
from barwright.streaming.job import UpsertJob


class DailyTopPicks(UpsertJob):
    """Re-ranks every minute affected by a batch, since rescoring can drop a pick from the top k.

    The daily top k is computed from the per-minute top k, without rescanning the day's predictions.
    Each minute or date stores its picks in one row, so an upsert replaces them all at once, even
    when no picks remain.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        k: int = 3,
        threshold: float = BUY_THRESHOLD,
    ) -> None:
        super().__init__(spark, folder)
        self.k = k
        self.is_buy = buy_signal_expr(threshold)
        self.scores = Table(
            spark, f"{folder}/scores", BAR_KEY, ["score_id"], by_time=True
        )
        self.minutes = Table(spark, f"{folder}/minute_leaders", ["ts"], by_time=True)
        self.leaders = Table(spark, f"{folder}/daily_leaders", ["date"])

    def apply(self, batch: DataFrame) -> None:
        new_scores = build_prediction_panel(batch).rows.select(
            *BAR_KEY, "score_id", "probability"
        )
        scores = self.scores.read_near(self.scores.upsert(new_scores), MINUTE_SECONDS)
        scores = scores.selectExpr(
            "*", f"{interval_start('ts', MINUTE_SECONDS)} AS minute"
        )
        signal_counts = aggregate(
            scores, ["minute"], {"buy_signals": f"count_if({self.is_buy})"}
        )
        minute_top_k = self._with_leaders(
            signal_counts, scores.filter(self.is_buy), "minute"
        )
        updated_minutes = self.minutes.upsert(
            minute_top_k.withColumnRenamed("minute", "ts")
        )

        minutes = self.minutes.read_near(updated_minutes, DAY_SECONDS)
        minutes = minutes.selectExpr(f"{utc_date()} AS date", "buy_signals", "leaders")
        signal_counts = aggregate(
            minutes, ["date"], {"buy_signals": "sum(buy_signals)"}
        )
        candidates = minutes.selectExpr("date", "inline(leaders)").drop("place")
        self.leaders.upsert(self._with_leaders(signal_counts, candidates, "date"))

    def result(self) -> DataFrame:
        return self.leaders.read().selectExpr("date", "inline(leaders)", "buy_signals")

    def _with_leaders(
        self, groups_df: DataFrame, candidates: DataFrame, group_col: str
    ) -> DataFrame:
        top_k_df = top_k(candidates, [group_col], get_ranking_order(), self.k, "place")
        agg_exprs = {"leaders": "collect_list(struct(place, ticker, ts, probability))"}
        return groups_df.join(
            aggregate(top_k_df, [group_col], agg_exprs), group_col, "left"
        )
