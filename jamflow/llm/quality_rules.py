"""Rejecting junk by a cascade of rules that stops at the first one a text breaks.

For independent rules the cheapest order is by falling rejection rate per cost. Both are measured on
a sample. The order only decides how much work is done, never whether a text is kept. Everything
here is built from Spark's own functions, and the cascade itself needs no shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    java_method,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from jamflow.functions.columns import evaluate_once
from jamflow.llm.corpus import sample_by_hash, text_or_empty, unique_column_name
from jamflow.llm.text_measures import (
    dup_line_chars,
    n_bullet_lines,
    n_capitals,
    n_dup_lines,
    n_ellipsis_lines,
    n_letterless_words,
    n_lines,
    n_repeat_words,
    n_symbols,
    n_words,
    word_chars,
)
from jamflow.sources.tables import load_table

Measure = Callable[[Column], Column]


@dataclass(frozen=True)
class Rule:
    """Rejects a text if ``measure`` is under ``at_least`` or over ``at_most``.

    With ``per``, the bounds are percentages of that other measure.
    """

    name: str
    measure: Measure
    per: Measure | None = None
    at_least: int | None = None
    at_most: int | None = None

    def rejects(self, value_of: Callable[[Measure], Column]) -> Column:
        """Whether the rule is broken, given the column that holds each measure."""
        amount = 100 * value_of(self.measure)
        unit = value_of(self.per) if self.per else lit(100)
        too_low = lit(False) if self.at_least is None else amount < self.at_least * unit
        too_high = lit(False) if self.at_most is None else amount > self.at_most * unit
        return too_low | too_high


@dataclass(frozen=True)
class RuleEstimate:
    """The share of the sampled texts that a rule rejects, and its mean time per text."""

    rule: Rule
    rejection_rate: float
    nanoseconds: float


BASE_RULES = (
    Rule("too_few_words", n_words, at_least=50),
    Rule("repeated_words", n_repeat_words, per=n_words, at_most=50),
)

# After Rae et al. (2021), with room for languages that have longer words than English.
RULES = (
    *BASE_RULES,
    Rule("short_words", word_chars, per=n_words, at_least=300),
    Rule("long_words", word_chars, per=n_words, at_most=1_200),
    Rule("symbols", n_symbols, per=n_words, at_most=10),
    Rule("letterless_words", n_letterless_words, per=n_words, at_most=20),
    Rule("shouting", n_capitals, per=word_chars, at_most=40),
    Rule("repeated_lines", dup_line_chars, per=word_chars, at_most=30),
    Rule("bullet_list", n_bullet_lines, per=n_lines, at_most=90),
    Rule("teasers", n_ellipsis_lines, per=n_lines, at_most=30),
)

BASE_MEASURES = (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)


def run_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[Measure] = (),
    sample_rows: int = 1_000,
    text_col: str = "text",
) -> DataFrame:
    """Estimate the rules on ``sample_rows`` texts, then apply them to all in the best order."""
    estimates = estimate_rules(docs, rules, report, sample_rows, text_col)
    return apply_rules(docs, order_rules(estimates), report, text_col)


def estimate_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[Measure] = (),
    sample_rows: int = 1_000,
    text_col: str = "text",
) -> list[RuleEstimate]:
    """Run every rule on a sample of distinct texts, reading the executor's clock between rules.

    Measures in ``report`` are computed for every text anyway, so they cost a rule nothing.
    """
    texts = docs.select(text_or_empty(text_col).alias("text")).withColumn(
        "digest", xxhash64("text")
    )
    drawn = sample_by_hash(texts.select("digest"), col("digest"), sample_rows)
    sample = texts.join(broadcast(drawn), "digest", "left_semi").distinct()
    sample, value_of = _add_measures(sample, report, "text")

    def timed(rule: Rule) -> Column:
        broken = rule.rejects(value_of).alias("broken")
        trial = struct(
            _nano_time().alias("before"), broken, _nano_time().alias("after")
        )
        # Inside a lambda Spark computes the fields in order, and shares no work between rules.
        return evaluate_once(lit(0), lambda _: trial)

    trials = sample.select(posexplode(array(*map(timed, rules))).alias("rule", "trial"))
    means = trials.groupBy("rule").agg(
        expr("avg(CAST(trial.broken AS int))"), expr("avg(trial.after - trial.before)")
    )
    measured = {number: figures for number, *figures in means.collect()}
    return [
        RuleEstimate(rule, *measured.get(n, (0.0, 0.0))) for n, rule in enumerate(rules)
    ]


def order_rules(estimates: Sequence[RuleEstimate]) -> list[Rule]:
    """The rules by falling rejections per nanosecond. Among equals the cheaper one comes first."""

    def priority(estimate: RuleEstimate) -> tuple[float, float]:
        return (
            -estimate.rejection_rate / max(estimate.nanoseconds, 1.0),
            estimate.nanoseconds,
        )

    return [estimate.rule for estimate in sorted(estimates, key=priority)]


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    report: Sequence[Measure] = (),
    text_col: str = "text",
) -> DataFrame:
    """Add ``rejected_by``, the first broken rule, and ``kept``; later rules are not evaluated.

    Each measure in ``report`` is added under its own name. A null or empty text measures 0
    throughout, and a value that lies exactly on a bound passes.
    """
    measured, value_of = _add_measures(docs, report, text_col)
    verdicts = (when(rule.rejects(value_of), rule.name) for rule in rules)
    judged = _add_columns_without_inlining(
        measured, {"rejected_by": coalesce(*verdicts)}
    )
    return judged.withColumn("kept", col("rejected_by").isNull())


def document_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's base measures, whether they alone reject it, and the cascade's verdict."""
    judged = run_cascade(load_table(spark, data_dir, "documents"), report=BASE_MEASURES)
    too_short, repetitive = (
        rule.rejects(lambda m: col(m.__name__)) for rule in BASE_RULES
    )
    measures = [measure.__name__ for measure in BASE_MEASURES]
    return judged.select(
        "doc_id", *measures, (too_short | repetitive).alias("base_failed"), "kept"
    )


def _add_measures(
    docs: DataFrame, report: Sequence[Measure], text_col: str
) -> tuple[DataFrame, Callable[[Measure], Column]]:
    """``docs`` with the reported measures, and the way to get any measure from it."""

    def from_text(measure: Measure) -> Column:
        return measure(text_or_empty(text_col)).cast("long")

    def value_of(measure: Measure) -> Column:
        return col(measure.__name__) if measure in report else from_text(measure)

    return (
        _add_columns_without_inlining(docs, {m.__name__: from_text(m) for m in report}),
        value_of,
    )


def _add_columns_without_inlining(
    df: DataFrame, columns: dict[str, Column]
) -> DataFrame:
    """Add columns through a generator, so that no later filter copies their costly expressions."""
    holder = unique_column_name(df, "computed")
    packed = struct(*(column.alias(name) for name, column in columns.items()))
    computed = df.withColumn(holder, explode(array(packed)))
    return computed.withColumns({name: col(holder)[name] for name in columns}).drop(
        holder
    )


def _nano_time() -> Column:
    return java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")
