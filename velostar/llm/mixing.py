"""Sampling documents so that their tokens meet target shares by source, language and topic.

Iterative proportional fitting works on one row per combination of the three columns: it scales the
rows' token weights to the target shares of each column in turn until all hold at once. The weights
then become sampling probabilities. All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.llm.common import cut, table, unit_hash

#: Words that speak for a topic; the topic with the most of them wins, without any it is "general".
TOPIC_WORDS = {
    "technology": "api|code|data|http|https|password|server|software|token|www",
    "law": "agreement|copyright|court|law|legal|liability|license|licence|rights|terms|warranty",
    "contact": "address|call|contact|email|mail|phone",
}
#: At most this many combinations are sent to every task; more are joined by a shuffle.
BROADCAST_CELLS = 50_000
MISSING = "(none)"


def token_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _topic_pattern(words: str) -> Column:
    return F.lit(rf"(?i)\b(?:{words})\b")


def with_topic(docs: DataFrame, text_col: str, topic_words: dict[str, str] = TOPIC_WORDS) -> DataFrame:
    """`docs` with the `topic` whose words occur most often in the text; the first one listed wins ties."""
    # One pass over the text finds the words of all topics; only these are told apart.
    found = docs.withColumn("__words", F.concat_ws(" ", F.regexp_extract_all(text_col, _topic_pattern("|".join(topic_words.values())), F.lit(0))))
    counts = [F.struct(F.regexp_count("__words", _topic_pattern(w)).alias("n"), F.lit(-i).alias("first"), F.lit(t).alias("topic")) for i, (t, w) in enumerate(topic_words.items())]
    best = F.array_max(F.array(*counts))
    return found.withColumn("topic", F.when(F.col("__words") != "", best["topic"]).otherwise("general")).drop("__words")


def tempered_shares(cells: DataFrame, column: str, exponent: float) -> DataFrame:
    """Targets (`column`, `share`) between the present token shares (exponent 1) and equal ones (exponent 0)."""
    return cells.groupBy(column).agg(F.pow(F.sum("tokens"), F.lit(exponent)).alias("share"))


def _attainable(values: DataFrame, whole: float) -> DataFrame:
    """`values` with `share` scaled to sum to `whole`, where no value gets more than its `tokens`; what
    such values leave over goes to the others in proportion."""
    level, before = 0.0, -1
    rest, taken, full = values.agg(F.sum("share"), F.lit(0.0), F.lit(0)).first()
    while rest and full > before:
        level, before = (whole - taken) / rest, full
        short = F.col("share") * level >= F.col("tokens")
        rest, taken, full = values.agg(F.sum(F.when(~short, F.col("share"))), F.coalesce(F.sum(F.when(short, F.col("tokens"))), F.lit(0)), F.count_if(short)).first()
    return values.withColumn("share", F.least(F.col("share") * level, "tokens"))


def rake(
    cells: DataFrame, targets: dict[str, DataFrame], keep: float | None = None, tolerance: float = 1e-4, max_sweeps: int = 50
) -> DataFrame:
    """`cells` with `weight`: its `tokens` scaled so that the weights meet every target.

    A target lists a column's values and their `share`, which need not sum to 1; values without one
    get weight 0. The weights sum to 1, or with `keep` to that share of all tokens. In that case no
    weight exceeds the tokens of its row: rows that would are taken whole, and the others make up
    for them. Stops once no weight changed by more than `tolerance`, or after `max_sweeps`.
    """
    whole = 1.0 if keep is None else keep * (cells.agg(F.sum("tokens")).first()[0] or 0)
    most = F.lit(float("inf")) if keep is None else F.col("tokens").cast("double")
    wanted = {}
    for column, shares in targets.items():
        present = cut(shares.join(cells.groupBy(column).agg(F.sum("tokens").alias("tokens")).filter("tokens > 0"), column))
        if keep is None:
            total = present.agg(F.sum("share")).first()[0] or 1.0
            wanted[column] = present.select(column, (F.col("share") / total).alias("__share"))
        else:
            wanted[column] = _attainable(present, whole).select(column, F.col("share").alias("__share"))
    state = cells.withColumn("weight", F.col("tokens") * F.lit(1.0 if keep is None else float(keep)))
    for _ in range(max_sweeps):
        state = state.withColumn("__off", F.lit(0.0))
        for column, shares in wanted.items():
            free, full = (F.coalesce(F.sum(F.when(c, F.least("weight", most))), F.lit(0.0)) for c in (F.col("weight") < most, F.col("weight") >= most))
            totals = state.groupBy(column).agg(free.alias("__free"), full.alias("__full")).filter("__free + __full > 0")
            # Rows taken whole cannot grow, so the others are scaled to what is left of the target.
            left = F.when((F.col("__free") > 0) & (F.col("__share") > F.col("__full")), (F.col("__share") - F.col("__full")) / F.col("__free"))
            scales = totals.join(shares, column).select(column, F.coalesce(left, F.col("__share") / (F.col("__free") + F.col("__full"))).alias("__scale"))
            weight = F.col("weight") * F.coalesce("__scale", F.lit(0.0))
            change = F.abs(F.least(weight, most) / F.least("weight", most) - 1)
            state = state.join(scales, column, "left").select(
                *cells.columns, weight.alias("weight"), F.greatest("__off", F.when(weight > 0, change).otherwise(0.0)).alias("__off")
            )
        state = cut(state)
        if (state.agg(F.max("__off")).first()[0] or 0) <= tolerance:
            break
    return state.withColumn("weight", F.least("weight", most)).drop("__off")


def mix_documents(
    docs: DataFrame, exponents: dict[str, float], text_col: str = "text", id_col: str = "doc_id", seed: int = 1, keep: float | None = None
) -> DataFrame:
    """`docs` with `topic`, `n_tokens`, `probability` and `sampled`; these replace columns of the same name.

    `exponents` names the columns to balance, each with its tempering exponent. `keep` is the share of
    all tokens to draw: combinations too rare for their target are taken whole, without thinning the
    others. Without it, the probabilities are the largest that keep the targets exact, so the rarest
    combination decides how much of the corpus is drawn. A document's draw depends on its id and text only: equal rows share it. NULL sources or
    languages count as one value of their own; texts without words have no tokens and follow their
    combination, or are left out where it has no tokens at all.
    """
    plain = docs.drop("topic", "n_tokens", "probability", "sampled")
    keys = {c: f"__{c}" for c in exponents}
    counted = with_topic(plain, text_col).withColumn("n_tokens", token_count(F.col(text_col)))
    counted = counted.withColumns({k: F.coalesce(F.col(c).cast("string"), F.lit(MISSING)) for c, k in keys.items()})
    cells = cut(counted.groupBy(*keys.values()).agg(F.sum("n_tokens").alias("tokens")))
    weights = rake(cells, {k: tempered_shares(cells, k, exponents[c]) for c, k in keys.items()}, keep)
    rates = weights.withColumn("__rate", F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(0.0))
    most, size = rates.agg(F.max("__rate") if keep is None else F.lit(1.0), F.count("*")).first()
    rates = rates.select(*keys.values(), (F.col("__rate") / (most or 1.0)).alias("probability"))
    joined = counted.join(F.broadcast(rates) if size <= BROADCAST_CELLS else rates, list(keys.values()))
    drawn = joined.withColumn("sampled", unit_hash(F.lit(seed), F.col(id_col), F.xxhash64(text_col)) <= F.col("probability"))
    return drawn.select(*[f"`{c}`" for c in plain.columns], "topic", "n_tokens", "probability", "sampled")


#: Halfway between the present shares and equal ones for languages, closer to the present for the others.
EXPONENTS = {"source": 0.8, "lang": 0.7, "topic": 0.9}
#: Share of the corpus's tokens that a mix draws.
KEEP = 0.5


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, the probability that balances the corpus, and whether it is drawn."""
    mixed = mix_documents(table(spark, source_dir, "documents"), EXPONENTS, keep=KEEP)
    return mixed.select("doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled")
