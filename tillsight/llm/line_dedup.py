"""Lines that many documents repeat, exactly or with a few characters changed.

Segment-partition join: a line within k edits of another leaves one of the other's k + 1 segments
untouched, and some untouched segment has no more edits before it than segments, counted from the nearer
end of the line. Segments are as long for all lines of about one length, so every distinct line is
indexed by its segments and looks up the few substrings that can match those of lines up to k
characters shorter. All lines are first compared with the first line that holds one of their segments, by an
edit distance that fills a band around the diagonal. That settles most of a family with work that follows the
number of lines, not of pairs. Lines that share a segment with an earlier one but are not settled are then compared
with every line that shares one and holds about the same characters. Where many do, as with the copies of a notice that were each
changed elsewhere, lines are only compared if they differ at one place, or by a single edit at the first or last place where they
differ: two lines within three edits always do. All steps are built-in expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.quality_rules import SPACE
from tillsight.sources.tables import written

SHORTEST = 30
#: How many edits may lie between two lines, by the length of the shorter one from which it holds.
MAX_EDITS = {SHORTEST: 1, 60: 2, 100: 3}
#: From how many pairs on the lines that share a segment are compared by the places where they differ.
CROWD = 4_000
#: How many equal characters after an edit set it apart from the next one.
RUN = 4
#: How many pairs of a group one task compares before the group is dealt to several.
PAIRS = 4_000_000
#: Lines whose lengths differ by less have segments of one size.
STEP = 8
#: How many lines make a family, by the length from which it holds: clean documents share short phrases.
REPEATS = {0: 6, SHORTEST: 2}


def by_length(length: Column, setting: int | dict[int, int]) -> Column:
    """The value of a setting for a line: one number for all, or one from each length on."""
    steps = {0: setting} if isinstance(setting, int) else setting
    value = F.lit(0)
    for start, own in sorted(steps.items()):
        value = F.when(length >= start, F.lit(own)).otherwise(value)
    return value


def _based(lines: DataFrame, edits: dict[int, int], moved: bool) -> DataFrame:
    """Each line with the ``base`` length that sizes its segments and the ``k`` edits allowed there.

    With ``moved``, a row for each base that a line up to k characters shorter can have.
    """
    def rounded(size: Column) -> Column:
        out = F.lit(None).cast("int")
        for start in sorted(edits):
            out = F.when(size >= start, size - (size - start) % STEP).otherwise(out)
        return out

    length = F.length("line")
    bases = [rounded(length)]
    if moved:
        bases = [F.when(by_length(length - less, edits) >= less, rounded(length - less))
                 for less in range(max(edits.values()) + 1)]
    return (lines.select("*", F.explode(F.array_distinct(F.array(*bases))).alias("base")).where("base is not null")
            .withColumn("k", by_length(F.col("base"), edits)))


def _segments(based: DataFrame, most: int, moved: bool, within: Column) -> DataFrame:
    """A row for each segment of a line: its hash ``key`` (with ``within``), ``size`` and ``start``.

    With ``moved``, for each substring that matches a shorter line's segment. Of two lines within k edits, one has a
    segment that the other holds moved by at most as many characters as segments lie before it, counted from the
    nearer end.
    """
    size, k, keys, starts = F.col("size"), F.col("k"), [], []
    for i in range(most // 2 + 1):
        head, tail = size * i, F.length("line") - size * (i + 1)
        for name, start, used in ((i, head, k >= 2 * i), (-i - 1, tail, k >= 2 * i + 1)):
            for shift in (range(-i, i + 1) if moved else [0]):
                starts.append(start + shift)
                keys.append(F.when(used, F.xxhash64(within, F.lit(name), "base", F.substring("line", start + shift + 1, size))))
    others = [c for c in based.columns if c not in ("key", "start", "size")]
    # Starts are found after the rows are made, so that they cost nothing where only keys are used.
    return (based.withColumn("size", F.floor(F.col("base") / (k + 1)).cast("int"))
            .select(*others, "size", F.posexplode(F.array(*keys)).alias("cut", "key")).where("key is not null")
            .select(*others, "size", "key", F.get(F.array(*starts), F.col("cut")).alias("start")))


def segment_keys(lines: DataFrame, edits: dict[int, int], moved: bool) -> DataFrame:
    """Each line's segments, or with ``moved`` the substrings that match a shorter line's: see :func:`_segments`."""
    return _segments(_based(lines, edits, moved), max(edits.values()), moved, F.lit(0))


def hashed_lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Every line that holds a word: ``doc_id``, ``of_text`` (a hash of the document), ``at`` (the line's
    number, from 0), ``line`` and its hash ``h``."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("of_text"), F.col(text).alias("text"))
    return (rows.select("doc_id", "of_text", F.posexplode(F.split("text", "\n")).alias("at", "line"))
            .where(F.length(F.btrim("line", F.lit(SPACE))) > 0).withColumn("h", F.xxhash64("line")))


def _line_count(text: str) -> Column:
    return F.size(F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"),
                           lambda l: F.length(F.btrim(l, F.lit(SPACE))) > 0))


def _of_row(doc_id: str, text: str) -> Column:
    """Whether a row of :func:`_dropped` belongs to a document."""
    return F.col(doc_id).eqNullSafe(F.col("_of")) & (F.xxhash64(text) == F.col("_of_text"))


def repeated_lines(docs: DataFrame, max_edits: int | dict[int, int] = MAX_EDITS, shortest: int = SHORTEST,
                   repeats: int | dict[int, int] = REPEATS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find the lines to drop from each document.

    Of ``repeats`` or more equal lines (by default two, but six for short lines) only the first one stays, by document
    id and position. A line of ``shortest`` characters or more also goes, with all its copies, when any other line that
    occurs earlier lies within ``max_edits`` edits (by default one to three, by length of the shorter one). Lines are
    judged as they stand in the input, so the earlier line may go as well. Returns a row for each document: ``doc_id``, ``n_lines`` (with a word), ``n_dropped`` and ``dropped``,
    their numbers from 0.

    Null and empty texts have no lines, rows with the same id and text count as one document, those with the
    same id (or none) and other texts do not, null ids come first, other columns are ignored, and no rows
    give no rows. Lines, and texts with one id, are told apart by 64-bit hashes.
    """
    all_docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    dropped = _dropped(all_docs, max_edits, shortest, repeats)
    return (all_docs.join(dropped, _of_row("doc_id", "text"), "left")
            .select("doc_id", _line_count("text").cast("long").alias("n_lines"),
                    F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"),
                    F.coalesce("_dropped", F.array().cast("array<int>")).alias("dropped")))


def _judged(pairs: DataFrame, kinds: DataFrame, edits: dict[int, int]) -> DataFrame:
    """Pairs of lines (``h``, ``other``) with the place and text of both, the hash of the ``later`` one and whether the
    two are ``near``."""
    others = kinds.select(F.col("h").alias("other"), F.col("first").alias("other_first"), F.col("line").alias("other_line"))
    return (pairs.join(kinds.select("h", "first", "line"), "h").join(others, "other")
            .select("h", "first", "line", "other", "other_first", "other_line",
                    F.when(F.col("first") > F.col("other_first"), F.col("h")).otherwise(F.col("other")).alias("later"),
                    _near("line", "other_line", edits).alias("near")))


def _marks() -> Column:
    """A bit for each character (modulo 64) that a line holds an odd number of times."""
    return F.expr("aggregate(split(line, ''), 0L, (marks, c) -> marks ^ shiftleft(1L, ascii(c) % 64))")


def _alike() -> Column:
    """Whether the marks and lengths of two lines let them be near.

    An edit changes two marks at most, or one and the length.
    """
    marks = F.bit_count(F.col("marks").bitwiseXOR(F.col("other_marks")))
    return marks + F.abs(F.col("n_chars") - F.col("other_n_chars")) <= 2 * F.col("k")


def _near(line: str, other: str, edits: dict[int, int]) -> Column:
    within = by_length(F.least(F.length(line), F.length(other)), edits)
    return F.levenshtein(line, other, max(edits.values())).between(0, within)


def _compared(kinds: DataFrame, edits: dict[int, int]) -> DataFrame:
    """Compare distinct lines (``h``, ``first``, ``line``) with the first line that holds one of their segments."""
    # Every use reads all columns of ``kinds``, so that Spark shuffles the lines once for all of them.
    kinds = kinds.where("first.at >= 0")
    firsts = segment_keys(kinds, edits, False).groupBy("key").agg(F.min(F.struct("first", "h")).alias("rep"))
    pairs = (segment_keys(kinds, edits, True).select("h", "key").join(firsts, "key").where("h != rep.h")
             .select("h", F.col("rep.h").alias("other")).distinct())
    return _judged(pairs, kinds, edits)


def _crowds(longer: DataFrame, shorter: DataFrame, pairs: int) -> DataFrame:
    """The keys by which more than so many pairs meet, and into how many parts each side is dealt."""
    n = (longer.select("key", F.lit(1).alias("l"), F.lit(0).alias("s"))
         .unionAll(shorter.select("key", F.lit(0).alias("l"), F.lit(1).alias("s")))
         .groupBy("key").agg((F.sum("l") * F.sum("s").cast("double")).alias("n")).where(F.col("n") > pairs))
    return written(n.select("key", F.ceil(F.sqrt(F.col("n") / PAIRS)).cast("int").alias("parts")), "shared-segments")


def _other(lines: DataFrame) -> DataFrame:
    return lines.withColumnsRenamed({"h": "other", **{c: f"other_{c}" for c in ("first", "open", "marks", "n_chars", "next", "block")}})


def _undecided() -> Column:
    """Whether a pair, met with the longer line first, may be near and would settle the later line."""
    longer = F.struct("n_chars", "first") > F.struct("other_n_chars", "other_first")
    return longer & _alike() & F.when(F.col("first") > F.col("other_first"), F.col("open")).otherwise(F.col("other_open"))


def _places(based: DataFrame, backwards: bool = False) -> DataFrame:
    """A row for every few characters of a line: a hash of all ``before``, the ``next`` ones and the ``block`` they begin.

    ``around`` is a hash of all but a stretch from there on that holds up to k edits with short runs between them.
    Steps are wider in long lines, so that the work follows their length.
    """
    line, at, step, k = F.col("line"), F.col("at"), F.col("step"), F.col("k")
    rows = (based.withColumn("line", F.reverse("line") if backwards else line)
            .withColumn("step", F.greatest(F.lit(4), F.floor(F.col("base") / 32)).cast("int"))
            .withColumn("at", F.explode(F.sequence(F.lit(0), F.length("line"), step)))
            .withColumn("before", F.xxhash64("base", "at", F.substring(line, F.lit(1), at))))
    after = F.greatest(F.lit(0), F.col("base") - at - step - (k - 1) * (step + RUN) - k)
    return rows.select("h", "first", "open", "marks", "n_chars", "k", "step", "before", F.substring(line, at + 1, step).alias("next"),
                       F.substring(line, at + 1, step + RUN).alias("block"),
                       F.xxhash64("before", F.substring(line, F.length(line) - after + 1, after)).alias("around"))


def _forks(longer: DataFrame, shorter: DataFrame, backwards: bool = False) -> list[DataFrame]:
    """The places of both sides up to which lines are equal that go on differently."""
    sides = [_places(side, backwards) for side in (longer, shorter)]
    forks = sides[0].groupBy("before").agg(F.min("next").alias("a"), F.max("next").alias("b")).where("a != b").select("before")
    return [written(side.join(forks, "before", "left_semi"), "line-places") for side in sides]


def _one_edit_first(longer: DataFrame, shorter: DataFrame) -> DataFrame:
    """Pairs of lines that are equal up to a single edit and for a run after it."""
    def cut(places: DataFrame) -> DataFrame:
        block, size = F.col("block"), F.col("step") + RUN
        less = F.transform(F.sequence(F.lit(0), F.col("step") - 1),
                           lambda i: F.concat(F.substring(block, F.lit(1), i), F.substring(block, i + 2, size)))
        every = F.array_distinct(F.array_append(less, F.substring(block, F.lit(1), size - 1)))
        return places.select("before", "next", "block", "step").distinct().select("before", "next", "block", F.explode(every).alias("cut"))

    # Blocks are matched before lines, as most lines hold the same ones.
    blocks = (cut(longer).join(_other(cut(shorter)), ["before", "cut"]).where("next != other_next")
              .select("before", "block", "other_block").distinct())
    return (longer.join(blocks, ["before", "block"]).drop("k", "next").join(_other(shorter), ["before", "other_block"])
            .where(_undecided()).select("h", "other"))


def _one_place(longer: DataFrame, shorter: DataFrame) -> DataFrame:
    """Pairs of lines that are equal but for one short stretch."""
    sides = [side.select("h", "first", "open", "marks", "n_chars", "k", "next", F.col("around").alias("key")).where("k > 1")
             for side in (longer, shorter)]
    crowds, part = _crowds(*sides, PAIRS), F.pmod("h", F.col("parts"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    longer, shorter = (side.join(crowds, "key", "left").fillna(1, ["parts"]) for side in sides)
    longer = longer.select("*", part.alias("row"), every.alias("column"))
    shorter = _other(shorter.select("*", part.alias("column"), every.alias("row")).drop("k", "parts"))
    return (longer.join(shorter, ["key", "row", "column"]).where(F.col("next") != F.col("other_next")).where(_undecided())
            .select("h", "other"))


def _pairs_by_place(lines: DataFrame, edits: dict[int, int]) -> DataFrame:
    """Pairs of lines among which are all within up to three edits.

    Of three edits, the first or the last one stands alone, or all are close together.
    """
    longer, shorter = (_based(lines, edits, moved) for moved in (True, False))
    ahead, back = _forks(longer, shorter), _forks(longer.where("k > 2"), shorter.where("k > 2"), backwards=True)
    return _one_place(*ahead).unionByName(_one_edit_first(*ahead)).unionByName(_one_edit_first(*back))


def _near_in_crowds(longer: DataFrame, shorter: DataFrame, edits: dict[int, int], later: str) -> DataFrame:
    """Hashes of the later lines of near pairs among segments that very many lines share."""
    sides = []
    for side, moved in ((longer, True), (shorter, False)):
        start, size = F.col("start"), F.col("size")
        rest = F.concat(F.substring("line", F.lit(1), start), F.substring("line", start + size + 1, F.length("line")))
        cut = side.select("h", "first", "marks", "n_chars", "k", F.col("line").alias("whole"), rest.alias("line"),
                          (F.col("base") - size).alias("base"), F.col("key").alias("of"))
        sides.append(_segments(cut, max(edits.values()), moved, F.col("of")))
    crowds, part = _crowds(*sides, PAIRS), F.pmod("h", F.col("parts"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    longer, shorter = (side.join(crowds, "key", "left").fillna(1, ["parts"]) for side in sides)
    longer = longer.select("key", "h", "first", "marks", "n_chars", "k", "whole", part.alias("row"), every.alias("column"))
    shorter = shorter.select("key", F.col("h").alias("other"), F.col("first").alias("other_first"),
                             F.col("marks").alias("other_marks"), F.col("n_chars").alias("other_n_chars"),
                             F.col("whole").alias("other_whole"), part.alias("column"), every.alias("row"))
    in_order = F.col("first") > F.col("other_first") if later == "h" else F.col("first") < F.col("other_first")
    return (longer.join(shorter, ["key", "row", "column"]).where(in_order & _alike()).where(_near("whole", "other_whole", edits))
            .select(F.col(later).alias("h")).distinct())


def _near_earlier(lines: DataFrame, edits: dict[int, int]) -> DataFrame:
    """Hashes ``h`` of the distinct lines for which an earlier one is near."""
    kinds = (lines.where(F.length("line") >= min(edits))
             .groupBy("h").agg(F.min("place").alias("first"), F.any_value("line").alias("line")))
    pairs = written(_compared(kinds, edits), "near-lines")
    # A line that shares a segment with an earlier one is the later line of some pair, and both are in pairs.
    both = pairs.select("h", "first", "line", "later", "near").unionAll(
        pairs.select("other", "other_first", "other_line", "later", "near"))
    later = F.col("later") == F.col("h")
    met = written(both.groupBy("h").agg(F.any_value("first").alias("first"), F.any_value("line").alias("line"),
                                        (F.max(later) & ~F.max(later & F.col("near"))).alias("open"))
                  .withColumns({"marks": _marks(), "n_chars": F.length("line")}), "lines-with-shared-segments")
    longer, shorter = segment_keys(met, edits, True), segment_keys(met, edits, False)
    crowds = _crowds(longer, shorter, CROWD)
    few = (longer.select("h", "first", "open", "marks", "n_chars", "k", "key").join(crowds, "key", "left_anti")
           .join(_other(shorter.select("h", "first", "open", "marks", "n_chars", "key")), "key")
           .where(_undecided()).select("h", "other"))
    by_place = max(edits.values()) <= 3
    crowded = not crowds.isEmpty()
    if crowded and by_place:
        many = longer.join(crowds, "key", "left_semi").select("h").unionAll(shorter.join(crowds, "key", "left_semi").select("h"))
        few = few.unionByName(_pairs_by_place(written(met.join(many, "h", "left_semi"), "crowded-lines"), edits))
    found = pairs.unionByName(_judged(few.distinct(), met, edits)).where("near").select(F.col("later").alias("h"))
    if crowded and not by_place:
        longer, shorter = (side.join(crowds, "key", "left_semi") for side in (longer, shorter))
        found = (found.unionByName(_near_in_crowds(longer.where("open"), shorter, edits, "h"))
                 .unionByName(_near_in_crowds(longer, shorter.where("open"), edits, "other")))
    return found.distinct()


def _dropped(docs: DataFrame, max_edits: int | dict[int, int] = MAX_EDITS, shortest: int = SHORTEST,
             repeats: int | dict[int, int] = REPEATS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The numbers of the lines to drop, ``_dropped``, by the document's id and the hash of its text."""
    steps = {0: max_edits} if isinstance(max_edits, int) else max_edits
    edits = {max(start, shortest): k for start, k in sorted(steps.items())}
    lines = hashed_lines(docs, doc_id, text).withColumn("place", F.struct("doc_id", "of_text", "at"))
    equal = (lines.select("h", "place", by_length(F.length("line"), repeats).alias("enough"))
             .groupBy("h").agg(F.count("*").alias("n"), F.min("place").alias("first"), F.max("enough").alias("enough"))
             .where("n >= enough").select("h", "first"))
    nowhere = F.lit(None).cast(lines.schema["place"].dataType)  # no copy of such a line stays
    families = (equal.unionByName(_near_earlier(lines, edits).select("h", nowhere.alias("first")))
                .groupBy("h").agg(F.when(F.count("*") == F.count("first"), F.min("first")).alias("first")))
    return (lines.select("doc_id", "of_text", "at", "h", "place").join(families, "h")
            .where(~F.col("place").eqNullSafe(F.col("first")))
            .groupBy(F.col("doc_id").alias("_of"), F.col("of_text").alias("_of_text"))
            .agg(F.array_sort(F.collect_set("at")).alias("_dropped")))


def without_repeated_lines(docs: DataFrame, **settings) -> DataFrame:
    """The documents without the lines that :func:`repeated_lines` drops, all columns kept.

    A document that loses every line leaves; one that had no line with a word stays as it is.
    """
    doc_id, text = settings.get("doc_id", "doc_id"), settings.get("text", "text")
    rest = F.array_join(F.filter(F.split(text, "\n"), lambda l, i: ~F.array_contains("_dropped", i)), "\n")
    return (docs.join(_dropped(docs, **settings), _of_row(doc_id, text), "left")
            .where(F.col("_dropped").isNull() | (F.size("_dropped") < _line_count(text)))
            .withColumn(text, F.when(F.col("_dropped").isNull(), F.col(text)).otherwise(rest))
            .select(*docs.columns))
