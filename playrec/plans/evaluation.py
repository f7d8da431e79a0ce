"""Jobs of the holdout evaluation: split, universe, negatives, scores and AUC."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playrec.operators import evaluation as ev
from playrec.plans import inputs

SEED = 42


@dataclass
class Holdout:
    """A staged split and the tables every evaluation shares."""

    split: DataFrame
    universe: DataFrame
    positives: DataFrame
    negatives: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.split.where(F.col("split") == "train")

    def pairs(self) -> DataFrame:
        return ev.labelled_pairs(self.split, self.negatives)


def holdout(spark: SparkSession, data_dir: str, quarantine: bool = True) -> Holdout:
    """Split canonical plays, number the universe and draw the shared negative sample."""
    canon = (
        inputs.quarantined_canonical_plays(spark, data_dir)
        if quarantine
        else inputs.canonical_plays(spark, data_dir)
    )
    split = inputs.stage(ev.holdout_split(canon, SEED), spark, "holdout_split")
    universe = inputs.stage(ev.item_universe(split), spark, "item_universe")
    positives = ev.user_positives(split)
    # The sampler checkpoints each round's accepted draws, so its result needs no staging.
    negatives = ev.sample_negatives(spark, split, universe, positives, SEED)
    return Holdout(split, universe, positives, negatives)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical plays tagged train or validation by a seeded hash (90/10)."""
    return ev.holdout_split(inputs.canonical_plays(spark, data_dir), SEED)


def holdout_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, listeners, artists and plays on each side of the split."""
    return ev.split_summary(holdout_split(spark, data_dir))


def item_universe_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct canonical artists numbered densely in ascending id order."""
    return ev.item_universe(holdout_split(spark, data_dir))


def user_holdout_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listener: distinct held-out artists and held-out rows."""
    return ev.user_positives(holdout_split(spark, data_dir))


def cold_start_holdout_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows whose listener, artist or either never appears in training."""
    return ev.cold_start_coverage(holdout_split(spark, data_dir))


def sample_negative_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listener, as many sampled negative artists as held-out artists."""
    return holdout(spark, data_dir, quarantine=False).negatives


def negative_sample_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners for whom fewer negatives than held-out artists were found."""
    h = holdout(spark, data_dir, quarantine=False)
    return ev.negative_shortfall(h.positives, h.negatives)


def score_pairs_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out and negative pairs scored by the artist's total training plays."""
    h = holdout(spark, data_dir, quarantine=False)
    scored = ev.popularity_scorer(h.train)(h.pairs())
    return scored.select("user_id", "item_id", F.col("label").cast("int"), "score")


def per_user_popularity_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's sampled AUC under the popularity baseline."""
    h = holdout(spark, data_dir, quarantine=False)
    return ev.auc_per_user(ev.popularity_scorer(h.train)(h.pairs()))


def popularity_holdout_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sampled per-listener AUC of the popularity baseline, and the user count."""
    h = holdout(spark, data_dir)
    return ev.evaluate(h.pairs(), ev.popularity_scorer(h.train))


def sampled_auc_fixed_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sampled AUC of a fixed arithmetic scorer that drops some pairs."""
    h = holdout(spark, data_dir, quarantine=False)
    return ev.evaluate(h.pairs(), ev.modulo_scorer(1000, 13))
