"""Jobs of the factor-model recommender: training, scoring, top-k and model comparison."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playrec.operators import evaluation as ev
from playrec.operators import aliases, factors, listening
from playrec.operators.similarity import nearest_by_cosine
from playrec.plans import inputs
from playrec.plans.evaluation import SEED, Holdout, holdout
from playrec.session import work_path

# The tuning grid: rank varies slowest and alpha fastest.
GRID_RANKS = [10, 50]
GRID_REGS = [1.0, 0.0001]
GRID_ALPHAS = [1.0, 40.0]


def _saved_factors(spark: SparkSession, model, name: str) -> DataFrame:
    """Save the user and item factor tables and return them read back."""
    path = work_path(spark, name)
    model.userFactors.write.parquet(path + "/user")
    model.itemFactors.write.parquet(path + "/item")
    users = spark.read.parquet(path + "/user").select(
        F.lit("user").alias("side"), F.col("id").cast("int"), "features"
    )
    items = spark.read.parquet(path + "/item").select(
        F.lit("item").alias("side"), F.col("id").cast("int"), "features"
    )
    return users.unionByName(items)


def _all_plays_model(spark: SparkSession, data_dir: str, quarantine: bool = False):
    canon = (
        inputs.quarantined_canonical_plays(spark, data_dir)
        if quarantine
        else inputs.stage(inputs.canonical_plays(spark, data_dir), spark, "canonical_plays")
    )
    return factors.train_factors(spark, canon), canon


def train_implicit_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default implicit model on all canonical plays; save its factor tables."""
    model, _ = _all_plays_model(spark, data_dir)
    return _saved_factors(spark, model, "implicit_factors")


def train_explicit_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an explicit-rating model (play counts as ratings); save its factor tables."""
    canon = inputs.stage(inputs.canonical_plays(spark, data_dir), spark, "canonical_plays")
    model = factors.train_factors(spark, canon, implicit=False, reg_param=0.1)
    return _saved_factors(spark, model, "explicit_factors")


def recommend_top5_all_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listener's five best artists under the all-plays implicit model."""
    model, _ = _all_plays_model(spark, data_dir)
    return factors.top_k(model, 5)


def listener_top5_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named top-five artists for each requested listener."""
    model, _ = _all_plays_model(spark, data_dir, quarantine=True)
    users = listening.requested_users(inputs.requests(spark, data_dir))
    recs = factors.top_k(model, 5, users)
    return factors.name_items(recs, inputs.catalog(spark, data_dir))


def recommend_with_popularity_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five named artists per requested listener: model picks, else the most played."""
    model, canon = _all_plays_model(spark, data_dir)
    catalog = inputs.catalog(spark, data_dir)
    users = listening.requested_users(inputs.requests(spark, data_dir))
    known = users.join(canon.select("user_id").distinct(), "user_id", "left_semi")
    unknown = users.join(canon.select("user_id").distinct(), "user_id", "left_anti")
    model_rows = factors.name_items(factors.top_k(model, 5, known), catalog).withColumn(
        "source", F.lit("model")
    )
    top = listening.top_by_plays(listening.artist_play_totals(canon), 5)
    popular = top.join(listening.distinct_names(catalog), "item_id").select(
        "position", "item_id", "name"
    )
    # Five positions times their names: a bounded list, attached to each unknown user as
    # a literal array instead of a join.
    picks = [
        F.struct(
            F.lit(r["position"]).cast("int").alias("position"),
            F.lit(r["item_id"]).cast("int").alias("item_id"),
            F.lit(r["name"]).cast("string").alias("name"),
        )
        for r in popular.collect()
    ]
    listed = F.array(*picks) if picks else F.array().cast(
        "array<struct<position:int,item_id:int,name:string>>"
    )
    fallback = unknown.select("user_id", F.explode(listed).alias("p")).select(
        "user_id",
        "p.position",
        "p.item_id",
        "p.name",
        F.lit(None).cast("float").alias("score"),
        F.lit("popular").alias("source"),
    )
    return model_rows.unionByName(fallback)


def score_pairs_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows scored by a model trained on the training split; cold rows dropped."""
    h = holdout(spark, data_dir, quarantine=False)
    model = factors.train_factors(spark, h.train)
    val = h.split.where(F.col("split") == "validation")
    return factors.score_pairs(model, val)


def als_holdout_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sampled per-listener AUC of the default implicit model on the holdout."""
    h = holdout(spark, data_dir)
    model = factors.train_factors(spark, h.train)
    return ev.evaluate(h.pairs(), factors.als_scorer(model))


def als_vs_popularity_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-listener AUC of the implicit model beside the popularity baseline."""
    h = holdout(spark, data_dir, quarantine=False)
    # Both scorers read the pairs, so they are put together once.
    pairs = inputs.stage(h.pairs(), spark, "labelled_pairs")
    pop = ev.auc_per_user(ev.popularity_scorer(h.train)(pairs)).select(
        "user_id", F.col("auc").alias("popularity_auc")
    )
    model = factors.train_factors(spark, h.train)
    als = ev.auc_per_user(factors.als_scorer(model)(pairs)).select(
        "user_id", F.col("auc").alias("als_auc")
    )
    return pop.join(als, "user_id", "full_outer").select("user_id", "popularity_auc", "als_auc")


def als_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight implicit settings ranked by sampled holdout AUC on one split and sample."""
    return _ranked_settings(spark, holdout(spark, data_dir))


def tune_and_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five named artists for every listener, by the best of eight settings trained again on all plays.

    The ranking of the settings and the final factors are saved in the work folder.
    """
    h = holdout(spark, data_dir)
    ranking = inputs.stage(_ranked_settings(spark, h), spark, "setting_ranking")
    best = ranking.where("position = 1").first()
    model = factors.train_factors(
        spark, h.split, rank=best["rank"], reg_param=best["reg_param"], alpha=best["alpha"]
    )
    _saved_factors(spark, model, "tuned_factors")
    names = listening.latest_names(inputs.catalog(spark, data_dir)).select("item_id", "name")
    return factors.top_k(model, 5).join(names, "item_id", "left").select(
        "user_id", "position", "item_id", "name", "score", F.lit(best["grid_index"]).alias("grid_index")
    )


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requested listener's five artists, with the three played artists that speak most for each."""
    model, canon = _all_plays_model(spark, data_dir)
    saved = _saved_factors(spark, model, "implicit_factors")
    users = listening.requested_users(inputs.requests(spark, data_dir))
    recs = inputs.stage(factors.top_k(model, 5, users), spark, "recommendations")
    reasons = factors.explain(recs, canon, saved.where("side = 'item'").select("id", "features"))
    names = listening.latest_names(inputs.catalog(spark, data_dir)).select("item_id", "name")
    reason_names = names.select(F.col("item_id").alias("reason_item_id"), F.col("name").alias("reason_name"))
    named = recs.join(reasons, ["user_id", "position"]).join(names, "item_id", "left")
    return named.join(reason_names, "reason_item_id", "left").select(
        "user_id", "position", "item_id", "name", "score", "reason", "reason_item_id", "reason_name", "contribution"
    )


def _ranked_settings(spark: SparkSession, h: Holdout) -> DataFrame:
    """Train every setting of the grid on the training rows and rank them on one sample of pairs."""
    train = h.train.select("user_id", "item_id", "rating").persist()
    pairs = h.pairs().persist()
    rows = []
    for index, (rank, reg, alpha) in enumerate(itertools.product(GRID_RANKS, GRID_REGS, GRID_ALPHAS)):
        model = factors.train_factors(spark, train, rank=rank, reg_param=reg, alpha=alpha)
        result = ev.evaluate(pairs, factors.als_scorer(model)).first()
        rows.append((index, rank, float(reg), float(alpha), result["auc"], int(result["users"])))
        del model
        factors.free_unused_shuffles(spark)
    train.unpersist()
    pairs.unpersist()
    results = spark.createDataFrame(
        rows, "grid_index int, rank int, reg_param double, alpha double, auc double, users bigint"
    )
    return ev.rank_models(results)


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five artists closest in taste to each played artist, with their current names."""
    saved = train_implicit_factors(spark, data_dir).where(F.col("side") == "item")
    names = listening.latest_names(inputs.catalog(spark, data_dir)).select(
        F.col("item_id").alias("similar_item_id"), F.col("name").alias("similar_name")
    )
    near = nearest_by_cosine(saved.select("id", "features")).select(
        F.col("id").cast("int").alias("item_id"), "position", F.col("other_id").cast("int").alias("similar_item_id"), "similarity"
    )
    return near.join(names, "similar_item_id", "left").select(
        "item_id", "position", "similar_item_id", "similar_name", "similarity"
    )


def recommend_new_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five artists for listeners that the model never saw, without training it again.

    The listeners of ``listener_requests`` are the newcomers: training leaves out all their plays.
    """
    canon = inputs.stage(inputs.canonical_plays(spark, data_dir), spark, "canonical_plays")
    newcomers = listening.requested_users(inputs.requests(spark, data_dir))
    model = factors.train_factors(spark, canon.join(newcomers, "user_id", "left_anti"))
    users = factors.fold_in(canon.join(newcomers, "user_id", "left_semi"), model.itemFactors)
    served = factors.with_users(model, users, work_path(spark, "newcomer_factors"))
    return factors.top_k(served, 5, served.userFactors.select(F.col("id").alias("user_id")))


def suggest_artist_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aliases that the alias list lacks: ids that share a name, each with the most played id of that name."""
    mapping = inputs.alias_map(spark, data_dir)
    totals = listening.artist_play_totals(inputs.canonical_plays(spark, data_dir))
    return aliases.suggest_aliases(listening.latest_names(inputs.catalog(spark, data_dir)), mapping, totals)


def top5_holdout_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many held-out artists the model's five picks contain, beside the five most played artists."""
    canon = inputs.quarantined_canonical_plays(spark, data_dir)
    split = inputs.stage(ev.holdout_split(canon, SEED), spark, "holdout_split")
    train = split.where(F.col("split") == "train")
    users = split.select("user_id").distinct()
    popular = [r["item_id"] for r in listening.top_by_plays(listening.artist_play_totals(train), 5).collect()]
    everyone = users.select("user_id", F.explode(F.array(*map(F.lit, popular)).cast("array<int>")).alias("item_id"))
    baseline = ev.list_quality(split, everyone, 5)
    if popular:
        picks = factors.top_k(factors.train_factors(spark, train), 5)
    else:
        picks = everyone
    names = ["precision", "recall"]
    als = ev.list_quality(split, picks, 5).select("users", *[F.col(c).alias(f"als_{c}") for c in names])
    return als.join(baseline.select("users", *[F.col(c).alias(f"popularity_{c}") for c in names]), "users")
