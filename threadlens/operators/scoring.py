"""Corpus-scale tone scoring driven by a lexicon table.

Three scores per text:

* ``compound``: rule-adjusted valence in [-1, 1], after the heuristics of
  Hutto and Gilbert (ICWSM 2014): capitals, boosters and dampeners up to three
  tokens back, negators up to three tokens back, a contrastive ``but`` and
  exclamation marks, normalised by ``s / sqrt(s^2 + alpha)``.
* ``polarity`` and ``subjectivity``: means over lexicon hits, after De Smedt
  and Daelemans (JMLR 2012): an intensifier directly before a hit scales both,
  a negator among the two tokens before it flips and halves polarity.

Plan shape, all in generated code (no Python, no interpreted lambdas), one
pass over the input and no shuffle when it is already partitioned by the key:

1. Per text, once: the tokens (one regex), their lower-cased forms and three
   copies shifted by one, two and three places (native array ops), the
   position of the first ``but``, the ``!`` count and whether any letter is
   lower case.  These are computed before the explode; an expression next to
   a generator would run once per token instead.
2. ``posexplode_outer`` of the zipped arrays gives one row per token with its
   three previous tokens; a lookup join with the lexicon (broadcast when its
   measured size is within the broadcast limit) marks hits.  Only hits survive,
   plus the first row of each text, the only one that carries the text's own
   row, so texts without hits and null texts keep it.
3. Three more lookup joins give the kinds of the previous tokens; each hit's
   contribution is a plain column expression.
4. ``groupBy(key)`` sums the contributions and takes the row of the first token.

Per-token compound contributions are summed as integers scaled by 1e10, so
the total (and a ``< 0`` test on it) does not depend on summation order.
Polarity and subjectivity are means over the hits whose lexicon entry has a
value.  Keys must be unique and non-null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.text import count_char, scoring_tokens
from threadlens.operators.lookup import lookup_side

LEXICON_COLUMNS = ["term", "kind", "valence", "polarity", "subjectivity", "intensity"]
SCORE_COLUMNS = ("compound", "polarity", "subjectivity")


@dataclass(frozen=True)
class ToneRules:
    """Constants of the scoring rules; the defaults follow the published heuristics."""

    caps_boost: float = 0.733
    modifier_step: float = 0.293
    distance_weights: tuple = (1.0, 0.95, 0.9)
    negation_factor: float = -0.74
    before_but: float = 0.5
    after_but: float = 1.5
    bang_step: float = 0.292
    max_bangs: int = 4
    alpha: float = 15.0
    polarity_negation: float = -0.5
    polarity_negation_window: int = 2
    contrast_word: str = "but"


DEFAULT_RULES = ToneRules()
_SCALE = 10_000_000_000  # fixed-point scale of per-token contributions


def score_tone(df: DataFrame, text: str, lexicon: DataFrame, keys: list[str], *,
               names: tuple[str, str, str] = SCORE_COLUMNS,
               rules: ToneRules = DEFAULT_RULES, lexicon_side: DataFrame | None = None) -> DataFrame:
    """Add the three tone scores of column ``text`` to every row of ``df``.

    ``keys`` must identify rows uniquely.  Output: one row per input row, all
    input columns (in order) plus ``names``, hash partitioned by ``keys``.
    Null text gives null scores; text without lexicon terms gives 0.
    """
    payload = [c for c in df.columns if c not in keys]
    lex = lexicon_side if lexicon_side is not None else lexicon.select(*LEXICON_COLUMNS)
    terms = lookup_side(lex.filter(F.col("kind") == "term").select(
        F.col("term").alias("_term"), F.col("valence").alias("_v"), F.col("polarity").alias("_lp"),
        F.col("subjectivity").alias("_lq")))
    modifiers = lookup_side(lex.filter(F.col("kind").isin("booster", "dampener", "negator")).select(
        "term", "kind", "intensity"))

    text_col = F.col(text)
    per_text = df.select(*keys, F.struct(*payload).alias("_row"), text_col.isNull().alias("_null"),
                         count_char(text_col, "!").alias("_bangs"),
                         F.coalesce(text_col.rlike(r"\p{Ll}"), F.lit(False)).alias("_has_lower"),
                         F.coalesce(scoring_tokens(text_col), F.array().cast("array<string>")).alias("tok"))
    n = F.size("tok")
    lowered = F.when(n > 0, F.split(F.lower(F.array_join("tok", " ")), " ")).otherwise(F.col("tok"))
    per_text = per_text.withColumn("ltok", lowered)
    shifted = [F.slice(F.concat(F.array_repeat(F.lit(None).cast("string"), back), F.col("ltok")), 1, n)
               .alias(f"p{back}") for back in (1, 2, 3)]
    # Zipped with a list of one, the row rides on the first token alone: copied
    # along with every token, it would cost the square of the text's length.
    per_text = per_text.select(*keys, "_null", "_bangs", "_has_lower",
                               (F.array_position("ltok", rules.contrast_word) - 1).alias("_but"),
                               F.arrays_zip("tok", "ltok", *shifted, F.array("_row").alias("row")).alias("_zip"))
    tokens = per_text.select(*keys, "_null", "_bangs", "_has_lower", "_but", F.posexplode_outer("_zip").alias("_pos", "_t"))
    hits = tokens.join(terms, tokens["_t"]["ltok"] == terms["_term"], "left")
    hits = hits.filter(F.col("_term").isNotNull() | (F.col("_pos") == 0))
    for back in (1, 2, 3):
        side = modifiers.select(F.col("term").alias(f"_m{back}"), F.col("kind").alias(f"_k{back}"),
                                F.col("intensity").alias(f"_i{back}"))
        hits = hits.join(side, hits["_t"][f"p{back}"] == side[f"_m{back}"], "left")
    contribution, p, q = _hit_scores(rules)
    hit = F.col("_term").isNotNull()
    grouped = hits.groupBy(*keys).agg(
        F.first(F.col("_t")["row"], ignorenulls=True).alias("_row"),
        F.first("_null").alias("_null"), F.first("_bangs").alias("_bangs"),
        F.sum(F.when(hit, contribution)).alias("_c"),
        F.sum(F.when(hit, p)).alias("_sp"), F.count(F.when(hit, p)).alias("_np"),
        F.sum(F.when(hit, q)).alias("_sq"), F.count(F.when(hit, q)).alias("_nq"))

    s = F.coalesce(F.col("_c"), F.lit(0)).cast("double") / F.lit(float(_SCALE))
    bangs = F.col("_bangs")
    pushed = s + F.signum(s) * F.lit(rules.bang_step) * F.least(bangs, F.lit(rules.max_bangs)).cast("double")
    compound = F.when(s == 0, F.lit(0.0)).otherwise(F.round(pushed / F.sqrt(pushed * pushed + F.lit(rules.alpha)), 4))
    polarity = F.when(F.col("_np") > 0, F.col("_sp") / F.col("_np")).otherwise(F.lit(0.0))
    subjectivity = F.when(F.col("_nq") > 0, F.col("_sq") / F.col("_nq")).otherwise(F.lit(0.0))
    present = ~F.col("_null")
    out = grouped.select(*keys, *[F.col("_row")[c].alias(c) for c in payload],
                         F.when(present, compound).alias(names[0]),
                         F.when(present, polarity).alias(names[1]),
                         F.when(present, subjectivity).alias(names[2]))
    return out.select(*df.columns, *names)


def _hit_scores(rules: ToneRules):
    """Per-hit compound contribution (scaled to a long), polarity and subjectivity."""
    v = F.col("_v")
    sign = F.signum(v)
    tok = F.col("_t")["tok"]
    caps = (tok == F.upper(tok)) & (tok != F.lower(tok)) & F.col("_has_lower")
    base = v + F.when(caps, F.lit(rules.caps_boost) * sign).otherwise(F.lit(0.0))
    boost = F.lit(0.0)
    negations = F.lit(0)
    for back, weight in zip((1, 2, 3), rules.distance_weights):
        kind = F.col(f"_k{back}")
        step = F.lit(rules.modifier_step) * sign * F.lit(weight)
        boost = boost + (F.when(kind == "booster", F.lit(1.0) * step)
                         .when(kind == "dampener", F.lit(-1.0) * step).otherwise(F.lit(0.0)))
        negations = negations + F.when(kind == "negator", F.lit(1)).otherwise(F.lit(0))
    pos, but = F.col("_pos"), F.col("_but")
    contrast = (F.when(but < 0, F.lit(1.0)).when(pos < but, F.lit(rules.before_but))
                .when(pos > but, F.lit(rules.after_but)).otherwise(F.lit(1.0)))
    score = (base + boost) * F.pow(F.lit(rules.negation_factor), negations) * contrast
    contribution = F.round(score * F.lit(float(_SCALE))).cast("long")

    adjacent = F.coalesce(F.col("_k1").isin("booster", "dampener"), F.lit(False))
    k = F.col("_i1")
    p = F.when(adjacent, F.least(F.greatest(F.col("_lp") * k, F.lit(-1.0)), F.lit(1.0))).otherwise(F.col("_lp"))
    q = F.when(adjacent, F.least(F.greatest(F.col("_lq") * k, F.lit(0.0)), F.lit(1.0))).otherwise(F.col("_lq"))
    negated = F.lit(False)
    for back in range(1, rules.polarity_negation_window + 1):
        negated = negated | F.coalesce(F.col(f"_k{back}") == "negator", F.lit(False))
    p = F.when(negated, p * F.lit(rules.polarity_negation)).otherwise(p)
    return contribution, p, q
