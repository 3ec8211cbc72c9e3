"""Text features: lexicon sentiment and hashed text vectors.

Both are built from each row's tokens with native operators: tokens are exploded with
their three predecessors, the lexicon (size-checked) is broadcast-joined once per role,
and per-token contributions and hashed signs are summed back per row with a hash
aggregate. No Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType, TimestampType

from tessera.config import TEXT_VECTOR_DIM
from tessera.functions.columns import tokens
from tessera.operators.joins import broadcast_if_small

# Multiplier applied to a word when one of the three tokens before it is a negator.
NEGATION_FACTOR = -0.74
# Normalisation constant of the compound score S / sqrt(S^2 + alpha).
SCORE_ALPHA = 15.0
# Largest lexicon broadcast to every task.
LEXICON_ROW_LIMIT = 200_000


def text_features(
    df: DataFrame,
    lexicon: DataFrame | None,
    id_col: str,
    text_col: str = "review_text",
    score_col: str | None = "score",
    vector_col: str | None = "text_vector",
    dim: int = TEXT_VECTOR_DIM,
    keep_text: bool = False,
) -> DataFrame:
    """Sentiment score and hashed text vector of every row, as native table operators.

    Each row's tokens are exploded together with the three tokens before each one (so
    no token array is copied per token); the lexicon is joined once per role — the
    token, and its three predecessors — with a broadcast hash join after a size check;
    per-token contributions and hashed signs are summed back per row with a partial
    aggregate. Rows must be unique in `id_col`; other columns are carried through.
    Rows whose text is null, empty or blank score 0 and get a zero vector.
    """
    carried = [c for c in df.columns if c != id_col and (keep_text or c != text_col)]
    toks = tokens(text_col)
    base = df.withColumn("_toks", toks)
    shifted = [
        F.slice(F.concat(F.array_repeat(F.lit(None).cast("string"), k), F.col("_toks")), 1, F.size("_toks"))
        for k in (1, 2, 3)
    ]
    exploded = base.select(
        F.col(id_col),
        *[F.col(c) for c in carried],
        F.posexplode_outer(
            F.arrays_zip(F.col("_toks").alias("t0"), shifted[0].alias("t1"), shifted[1].alias("t2"), shifted[2].alias("t3"))
        ).alias("_pos", "_z"),
    ).select(
        id_col, *carried, "_pos",
        F.col("_z.t0").alias("_t0"), F.col("_z.t1").alias("_t1"), F.col("_z.t2").alias("_t2"), F.col("_z.t3").alias("_t3"),
    )
    # Carried columns are functionally dependent on the id. Variable-width ones become
    # grouping keys, fixed-width ones are carried with first(): both keep the per-row
    # aggregate a hash aggregate (no sort of the token rows).
    fixed_width = (NumericType, BooleanType, TimestampType, TimestampNTZType, DateType)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    keys = [id_col] + [c for c in carried if not isinstance(types[c], fixed_width)]
    aggs = [F.first(F.col(c)).alias(c) for c in carried if c not in keys]
    token_cols = []
    if score_col is not None:
        if lexicon is None:
            raise ValueError("a lexicon is needed for the sentiment score")
        lex = broadcast_if_small(
            lexicon.where(F.col("token").isNotNull()).select("token", F.col("valence").cast("double").alias("valence"), "kind"),
            LEXICON_ROW_LIMIT,
        )
        for k in range(4):
            exploded = exploded.join(
                lex.select(F.col("token").alias(f"_t{k}"), F.col("valence").alias(f"_v{k}"), F.col("kind").alias(f"_k{k}")),
                f"_t{k}",
                "left",
            )
            if k == 0 and vector_col is None:
                # Only lexicon words contribute; keep one row per text so every id survives.
                exploded = exploded.where(
                    (F.col("_k0") == F.lit("word")) | F.col("_pos").isNull() | (F.col("_pos") == F.lit(0))
                )
        v = F.when(F.col("_k0") == F.lit("word"), F.col("_v0"))
        boost = F.coalesce(F.when(F.col("_k1") == F.lit("booster"), F.col("_v1")), F.lit(0.0))
        negated = F.coalesce(
            (F.col("_k1") == F.lit("negator")) | (F.col("_k2") == F.lit("negator")) | (F.col("_k3") == F.lit("negator")),
            F.lit(False),
        )
        m = F.when(negated, F.lit(NEGATION_FACTOR)).otherwise(F.lit(1.0))
        token_cols.append(((v + F.signum(v) * boost) * m).alias("_contrib"))
        aggs.append(F.coalesce(F.sum("_contrib"), F.lit(0.0)).alias("_s"))
    if vector_col is not None:
        h = F.md5(F.col("_t0"))
        token_cols.append(F.pmod(F.conv(F.substring(h, 1, 8), 16, 10).cast("long"), F.lit(dim)).alias("_idx"))
        token_cols.append(F.when(F.substring(h, 9, 1) <= F.lit("7"), F.lit(1)).otherwise(F.lit(-1)).alias("_sign"))
        aggs += [
            F.coalesce(F.sum(F.when(F.col("_idx") == F.lit(j), F.col("_sign"))), F.lit(0)).alias(f"_r{j}") for j in range(dim)
        ]
    # per-token values are computed once in a projection, then summed per row
    exploded = exploded.select(id_col, *carried, *token_cols)
    per_row = exploded.groupBy(*keys).agg(*aggs)
    out = [F.col(id_col), *[F.col(c) for c in carried]]
    if score_col is not None:
        out.append((F.col("_s") / F.sqrt(F.col("_s") * F.col("_s") + F.lit(SCORE_ALPHA))).alias(score_col))
    if vector_col is not None:
        raw = [F.col(f"_r{j}").cast("double") for j in range(dim)]
        norm = F.sqrt(sum((r * r for r in raw), F.lit(0.0)))
        out.append(
            F.when(norm > 0, F.array(*[r / norm for r in raw])).otherwise(F.array(*[F.lit(0.0) for _ in raw])).alias(vector_col)
        )
    return per_row.select(*out)


def score_reviews(reviews: DataFrame, lexicon: DataFrame, text_col: str = "review_text", out_col: str = "score", id_col: str = "review_id") -> DataFrame:
    """Adds the sentiment score of `text_col`; null, empty and blank text score 0."""
    return text_features(reviews, lexicon, id_col, text_col, out_col, None, keep_text=True)


def embed_reviews(reviews: DataFrame, text_col: str = "review_text", out_col: str = "text_vector", dim: int = TEXT_VECTOR_DIM, id_col: str = "review_id") -> DataFrame:
    """Adds the hashed, L2-normalised text vector (array<double>) of `text_col`."""
    return text_features(reviews, None, id_col, text_col, None, out_col, dim, keep_text=True)


def mean_vector(vector_col: str, dim: int = TEXT_VECTOR_DIM) -> Column:
    """Aggregate: component-wise mean of fixed-length vectors, as array<float>.

    One avg per component, so it stays a partial (map-side) aggregate."""
    return F.array(*[F.avg(F.get(F.col(vector_col), j)) for j in range(dim)]).cast("array<float>")
