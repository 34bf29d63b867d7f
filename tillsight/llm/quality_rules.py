"""A ledger of quality rules: every text is measured once, and policies are bit masks over the result.

Each rule owns one bit of ``failures``. A policy is a named set of rules; changing it, comparing
versions or asking what a single rule costs needs only the stored bits, never the texts again.
All measurements are built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "many_words": "n_words > 100000",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "word_length": "word_chars < 3 * n_words or word_chars > 10 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "capitals": "2 * n_capitals > word_chars",
}
#: Policies by version; a new version is added, so that earlier decisions can be repeated.
POLICIES = {"base": ("few_words", "repeated_words"), "2": tuple(RULES),
            "3": tuple(r for r in RULES if r != "many_words")}  # books and long reports are no worse for their length


def mask(rules: tuple[str, ...] | list[str]) -> int:
    """The bits of some rules."""
    order = list(RULES)
    return sum(1 << order.index(r) for r in set(rules))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements to every row; a null text has no words.

    A word is a run of characters other than ASCII white space. ``n_repeat_words`` counts the words
    covered by three-word windows that occur more than once in the text: windows are sorted as
    numbers, hash first and position last, so that equal ones lie side by side.
    """
    steps = [
        ("_text", f"coalesce(`{text}`, '')"),
        ("_words", "filter(split(_text, '[\\\\x20\\\\x09-\\\\x0D]+'), w -> w != '')"),
        ("n_words", "cast(size(_words) as long)"),
        ("word_chars", "cast(length(array_join(_words, '')) as long)"),
        ("n_symbols", "cast(regexp_count(_text, '[#*$%&|<>]') as long)"),
        ("n_capitals", "cast(regexp_count(_text, '\\\\p{Lu}') as long)"),
        ("_lines", "filter(split(_text, '\\n'), l -> l rlike '[^\\\\x20\\\\x09-\\\\x0D]')"),
        ("n_lines", "cast(size(_lines) as long)"),
        ("n_dup_lines", "cast(n_lines - size(array_distinct(_lines)) as long)"),
        ("_bits", "length(bin(n_words))"),
        ("_windows", "case when n_words < 3 then array() else sort_array(transform(slice(_words, 1, size(_words) - 2), "
                     "(w, i) -> shiftleft(xxhash64(w, _words[i + 1], _words[i + 2]), _bits) | i)) end"),
        ("_again", "sort_array(transform(filter(_windows, (x, i) -> "
                   "shiftright(x, _bits) = shiftright(get(_windows, i - 1), _bits) or "
                   "shiftright(x, _bits) = shiftright(get(_windows, i + 1), _bits)), "
                   "x -> x & (shiftleft(1L, _bits) - 1)))"),
        ("n_repeat_words", "aggregate(_again, named_struct('last', -3L, 'n', 0L), "
                           "(a, x) -> named_struct('last', x, 'n', a.n + least(3L, x - a.last)), a -> a.n)"),
    ]
    out = docs
    for name, how in steps:
        out = out.withColumn(name, F.expr(how))
    # As the rows of a generator, so that no filter on a measurement moves below and repeats the work.
    found = F.struct(*[name for name, _ in steps if not name.startswith("_")])
    return out.select(*docs.columns, F.inline(F.array(found)))


def failed_rules() -> Column:
    """A bit for each of :data:`RULES` that a measured row fails."""
    bits = [F.when(F.expr(failed), F.lit(1 << i)).otherwise(F.lit(0)) for i, failed in enumerate(RULES.values())]
    failures = bits[0]
    for b in bits[1:]:
        failures = failures.bitwiseOR(b)
    return failures.cast("long")


def quality_ledger(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Measure every document and record the rules that it fails.

    Returns ``doc_id``, the measurements and ``failures``, a bit for each of :data:`RULES` in their order.
    Null texts fail for lack of words, repeated rows are judged each on its own, other columns are
    ignored, and no rows give no rows.
    """
    measured = measure(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    return measured.drop("text").withColumn("failures", failed_rules())


def passes(policy: str, failures: str = "failures") -> Column:
    """Whether a ledger row fails none of a policy's rules."""
    return F.col(failures).bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only this rule rejects."""
    bits = F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy])))
    own = {r: mask([r]) for r in POLICIES[policy]}
    counts = ledger.agg(*[F.count_if(bits.bitwiseAND(F.lit(b)) != 0).alias(f"{r}_failed") for r, b in own.items()],
                        *[F.count_if(bits == b).alias(f"{r}_alone") for r, b in own.items()])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(f"{r}_failed").alias("n_failed"), F.col(f"{r}_alone").alias("n_alone"))
        for r in own])))


def judged(docs: DataFrame, policy: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The ledger with ``base_failed`` and ``kept``, the verdict of the policy."""
    ledger = quality_ledger(docs, doc_id, text)
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes("base")).alias("base_failed"), (passes("base") & passes(policy)).alias("kept"),
                         "n_lines", "n_capitals", "failures")


def passing_documents(docs: DataFrame, policy: str, text: str = "text") -> DataFrame:
    """The documents that fail none of a policy's rules, with all their columns."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("text"))
    return measure(rows).withColumn("failures", failed_rules()).where(passes(policy)).select("row.*")
