"""Remove lines that repeat an earlier line of the collection, also with small edits.

The longer a line, the more edits are allowed (``EDITS``), so that a changed number or short word
does not keep it. A segment-partition join finds the lines, with native expressions only:

1. Every distinct line is cut into one more segment than edits are allowed, so a line within
   that distance holds one segment unchanged. Segments are indexed by the class of the line's
   length; each line probes the substrings at which a segment of a line as long or a little
   shorter can stand.
2. Where more than ``COMMON`` lines have a segment, such as a usual opening, the rest of the line
   is cut once more, from its far end, and the key is extended by one of those segments.
3. Lines that share a key are compared by length and by the parities of the counts of their
   character pairs, of which each edit changes four at most; in large groups also by how often they have
   each letter. They first meet the earliest line of the key; only
   lines that do not repeat it meet the others, so large groups of copies stay cheap.
4. The pairs left are verified by their edit distance.

A line goes if it, or a line within the distance, occurs earlier; documents are ordered by id
and text. Lines of fewer than ``MIN_CHARS`` characters stay: brackets, headings and list items
belong to their text wherever they recur. Null and empty texts are returned
as they are, and rows equal in id and text keep the same lines. Other columns may have any name.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.plans.common import stored
from reviewlens.sources.tables import load_table

MIN_CHARS = 20
# Allowed edits of lines by their least length; of two lines the shorter one counts.
EDITS = {MIN_CHARS: 1, 40: 2, 60: 3, 80: 4}
# Lines of a segment from which on its key is extended.
COMMON = 64
# Characters compared before the next look at whether two long lines can still be near.
PIECE = 32
# Characters from which on a line is long.
LONG = 4096
# Characters whose counts are compared before the distance of two lines is computed.
LETTERS = " etaoinshrdlcumwfgypbvkjxqz.,-01"
# Words of 64 bits in the table that tells most lines without a shared segment, before their text is shuffled.
MARKS = 1 << 20
# Bits of a key's role: the line is indexed by it or probes it; it belongs to the line's own first or last segment; it
# needs no more of the rest than the piece at the far end. The number of the segment follows.
INDEXED, PROBED, AT_HEAD, AT_TAIL, AT_FAR_END, SEGMENT = 1, 2, 4, 8, 16, 5


def length_classes(max_edits: int | None = None) -> list[tuple[int, int, int]]:
    """Least length, end and allowed edits of each class of lines; a number given holds for all."""
    classes = EDITS if max_edits is None else {MIN_CHARS: max_edits}
    return list(zip(classes, [*list(classes)[1:], 1 << 31], classes.values(), strict=True))


def allowed_edits(line: Column, max_edits: int | None = None) -> Column:
    """Edits within which a line as long or longer repeats this one."""
    return F.coalesce(*(F.when(F.char_length(line) < end, edits) for _, end, edits in length_classes(max_edits)))


class Segment(NamedTuple):
    """A part of the lines of one length class, placed from the nearer end of a line.

    ``place`` counts the segments before it from that end. The part of the line beyond it can have ``rest`` edits and is
    cut into pieces of ``rest_width`` characters, from the far end.
    """
    least: int
    number: int
    from_end: bool
    place: int
    width: int
    rest: int
    rest_width: int


def segments(max_edits: int | None = None) -> list[Segment]:
    found = []
    for least, _, edits in length_classes(max_edits):
        width = least // (edits + 1)
        for number in range(edits + 1):
            from_end = number > edits // 2
            place = edits - number if from_end else number
            rest = edits - place
            found.append(Segment(least, number, from_end, place, width, rest, (least - (place + 1) * width) // (rest + 1)))
    return found


def segment_keys(line: Column, max_edits: int | None = None) -> Column:
    """Keys under which a line is indexed (``INDEXED`` in ``role``) and those it probes (``PROBED``).

    Some segment is unchanged and has as many edits before it as segments. So it is shifted by
    no more than that from the start of the line, and by no more than the edits left from its
    end. The bits of ``role`` from ``SEGMENT`` on number the segment.
    """
    size = F.char_length(line)
    none = F.array().cast("array<struct<key:bigint,role:int>>")
    keys = []
    for least, end, edits in length_classes(max_edits):
        probes = []
        for at, part in enumerate(segments(max_edits)):
            for shift in range(-part.place, part.place + 1) if part.least == least else ():
                start = -(part.place + 1) * part.width - shift if part.from_end else part.place * part.width + shift + 1
                role = at << SEGMENT | PROBED
                probes.append(F.struct(
                    F.xxhash64(F.lit(least), F.lit(part.number), F.substring(line, start, part.width)).alias("key"),
                    (F.lit(role) if shift else F.when(size < end, role | INDEXED).otherwise(role)).alias("role")))
        keys.append(F.when((size >= least) & (size - edits < end), F.array(*probes)).otherwise(none))
    return F.flatten(F.array(*keys))


def extended_keys(line: Column, key: Column, max_edits: int | None = None) -> Column:
    """The keys of a common segment together with each piece of the rest of the line."""
    def known(field: str) -> Column:
        return F.get(F.array(*(F.lit(getattr(part, field)) for part in segments(max_edits))), F.shiftright(key["role"], SEGMENT))

    def place(number: Column) -> Column:
        def shifted(shift: Column) -> Column:
            width = known("rest_width")
            start = F.when(known("from_end"), number * width + shift + 1).otherwise(-(number + 1) * width - shift)
            role = F.when(shift == 0, key["role"].bitwiseAND(F.lit(INDEXED | PROBED))).otherwise(PROBED)
            return F.struct(F.xxhash64(key["key"], number, F.substr(line, start, width)).alias("key"),
                            role.bitwiseOR(F.when(number == 0, AT_FAR_END).otherwise(0)).alias("role"))

        return F.transform(F.sequence(-number, number), shifted)

    return F.flatten(F.transform(F.sequence(F.lit(0), known("rest")), place))


def pair_parities(line: Column) -> Column:
    """64 bits, each flipped once for every pair of neighbouring characters that is hashed to it.

    The last character makes a pair with the end.
    """
    hashes = F.transform(F.array(F.split(line, "")), lambda chars: F.transform(
        chars, lambda char, i: F.hash(char, F.get(chars, i + 1)).bitwiseAND(F.lit(63))))[0]
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda bits, h: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), h)))


def letter_counts(line: Column) -> Column:
    """The count of each of ``LETTERS`` modulo four, in two bits of which a step up or down flips one."""
    def flipped(bits: Column, letter: Column) -> Column:
        n = F.octet_length(line) - F.octet_length(F.replace(line, letter, F.lit("")))
        gray = F.call_function("shiftright", F.lit(0b10110100), n.bitwiseAND(F.lit(3)) * 2).bitwiseAND(F.lit(3))
        return F.shiftleft(bits, 2).bitwiseOR(gray.cast("long"))

    return F.aggregate(F.array(*(F.lit(x) for x in LETTERS)), F.lit(0).cast("long"), flipped)


def within_edits(a: Column, b: Column, max_edits: int, edits: Column | None = None) -> Column:
    """Whether two strings are at most ``max_edits`` edits apart, or ``edits`` where that is given and smaller.

    The time of ``levenshtein`` grows with the square of the length, so strings of ``LONG`` characters are read
    another way. For each number of edits one integer holds, as bits, the diagonals that the alignment of
    the prefixes read so far can have reached. One step reads a character of ``b``. Strings are
    read in pieces of ``PIECE`` characters; once no diagonal can be reached, the rest is not read.
    """
    band = 2 * max_edits + 1
    full = (1 << band) - 1

    def down(x):
        return F.shiftright(x, 1)

    def up(x):
        return F.shiftleft(x, 1).bitwiseAND(F.lit(full))

    def step(reached, char, chars):
        def moved(same):
            now = [reached["e0"].bitwiseAND(same)]
            for e in range(1, max_edits + 1):
                less = reached[f"e{e - 1}"]
                now.append(reached[f"e{e}"].bitwiseAND(same).bitwiseOR(less).bitwiseOR(down(less))
                           .bitwiseOR(up(now[-1])))
            return F.struct(*(x.alias(f"e{e}") for e, x in enumerate(now)), (reached["at"] + 1).alias("at"))

        same = reduce(lambda x, y: x.bitwiseOR(y), (
            F.when(F.get(chars, reached["at"] + d - max_edits) == char, 1 << d).otherwise(0) for d in range(band)))
        return F.transform(F.array(same), moved)[0]

    def distance(x):
        start = [(1 << (max_edits + e + 1)) - (1 << max_edits) for e in range(max_edits + 1)]
        end = F.aggregate(
            F.sequence(F.lit(1), F.greatest(F.size(x["b"]), F.lit(1)), F.lit(PIECE)),
            F.struct(*(F.lit(s).alias(f"e{e}") for e, s in enumerate(start)), F.lit(0).alias("at")),
            lambda reached, first: F.when(reached[f"e{max_edits}"] == 0, reached).otherwise(F.aggregate(
                F.slice(x["b"], first, PIECE), reached, lambda now, char: step(now, char, x["a"]))))
        last = F.size(x["a"]) - F.size(x["b"]) + max_edits
        return F.transform(F.array(end), lambda e: F.get(
            F.array(*(e[f"e{k}"] for k in range(max_edits + 1))), x["edits"]).bitwiseAND(
                F.element_at(F.array(*(F.lit(1 << d) for d in range(band))), last + 1)) != 0)[0]

    pair = F.struct(F.split(a, "").alias("a"), F.split(b, "").alias("b"),
                    F.least(F.lit(max_edits), F.lit(max_edits) if edits is None else edits).alias("edits"))
    short = F.call_function("levenshtein", a, b, pair["edits"]) >= 0
    return F.when(F.abs(F.char_length(a) - F.char_length(b)) <= max_edits, F.when(F.char_length(a) < LONG, short).otherwise(
        F.transform(F.array(pair), distance)[0])).otherwise(False)


def _numbered_lines(docs: DataFrame) -> DataFrame:
    return (docs.select("doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .where(F.char_length("line") >= MIN_CHARS).withColumn("id", F.xxhash64("line")))


def _may_repeat(a: str, b: str) -> Column:
    """Whether the shorter of two lines is indexed where the longer one probes, and they may be near."""
    def fits(short: str, long: str) -> Column:
        edits = F.col(f"{short}.edits")
        return (F.col(f"{short}.role").bitwiseAND(F.lit(INDEXED)) > 0) & (F.col(f"{long}.role").bitwiseAND(F.lit(PROBED)) > 0) & (
            (F.col(f"{long}.size") - F.col(f"{short}.size")).between(0, edits)) & (
            F.coalesce(F.bit_count(F.col(f"{short}.letters").bitwiseXOR(F.col(f"{long}.letters"))), F.lit(0)) <= 2 * edits) & (
            F.bit_count(F.col(f"{short}.parities").bitwiseXOR(F.col(f"{long}.parities"))) <= 4 * edits)

    return fits(a, b) | fits(b, a)


def _verified(pairs: DataFrame, texts: DataFrame, max_edits: int | None) -> DataFrame:
    """Ids of the lines ``b`` of ``pairs(a, b)`` that are within the allowed edits of ``a``."""
    both = (pairs.distinct().join(texts.select(F.col("id").alias("a"), F.col("line").alias("line_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("line").alias("line_b")), "b"))
    edits = F.least(allowed_edits(F.col("line_a"), max_edits), allowed_edits(F.col("line_b"), max_edits))
    near = within_edits(F.col("line_a"), F.col("line_b"), max(k for *_, k in length_classes(max_edits)), edits)
    return both.where(near).select(F.col("b").alias("id")).distinct()


def _meet_here(a: str, b: str) -> Column:
    """Whether two lines that share a key are compared there, so that alike lines don't meet once for each key.

    Lines with the same opening segment can only differ behind it, so its keys alone find them; likewise from the end.
    """
    def has(part: int) -> Column:
        return F.col(f"{a}.role").bitwiseAND(F.lit(part)) == part

    same_head, same_tail = (F.col(f"{a}.{end}") == F.col(f"{b}.{end}") for end in ("head", "tail"))
    return (F.when(same_head & same_tail, has(AT_HEAD | AT_FAR_END)).when(same_head, has(AT_HEAD))
            .when(same_tail, has(AT_TAIL)).otherwise(True))


def _lines_of(ids: DataFrame, lines: DataFrame) -> DataFrame:
    """The rows of ``lines`` with one of the distinct ``ids(id)``; most others are left out before the shuffle."""
    word, bit = F.pmod(F.shiftright("id", 6), F.lit(MARKS)), F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("id").bitwiseAND(F.lit(63)).cast("int"))
    marks = ids.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("marks"))
    marked = lines.withColumn("word", word).join(F.broadcast(marks), "word").where(F.col("marks").bitwiseAND(bit) != 0)
    return marked.drop("word", "marks").join(ids, "id")


def edited_lines(lines: DataFrame, firsts: DataFrame, max_edits: int | None = None) -> DataFrame:
    """Ids of the lines of ``lines(id, line)`` that repeat an earlier line with edits."""
    # Only ids and keys of all lines are shuffled, once; the few lines that share a key are cut again.
    same = Window.partitionBy("key")
    shared = stored(
        lines.select("id", F.explode(segment_keys(F.col("line"), max_edits)).alias("k")).select("id", "k.key", "k.role")
        .select("*", F.min("id").over(same).alias("low"), F.max("id").over(same).alias("high"),
                F.bit_or("role").over(same).alias("roles"), F.count("*").over(same).alias("n"))
        .where((F.col("low") != F.col("high")) & (F.col("roles").bitwiseAND(F.lit(INDEXED)) > 0))
        .select("id", "key", "role", (F.col("n") > COMMON).alias("common")), "line_dedup")
    # The keys go to their line, so that it isn't shuffled with each of them.
    found = shared.groupBy("id").agg(F.collect_set(F.struct("key", "role", "common")).alias("found"))
    texts = stored(
        _lines_of(shared.groupBy("id").agg(F.bool_or("common").alias("common")), lines).dropDuplicates(["id"])
        .join(firsts, "id").select(
            "id", "line", "first", F.char_length("line").alias("size"),
            F.when(F.col("common"), letter_counts(F.col("line"))).alias("letters"),  # only large groups need them
            pair_parities(F.col("line")).alias("parities"), allowed_edits(F.col("line"), max_edits).alias("edits")),
        "line_dedup")

    def own_key(from_end: bool) -> Column:
        """The key of the line's own first or last segment; its id if no other line has that."""
        outer = [at for at, part in enumerate(segments(max_edits)) if part.place == 0 and part.from_end == from_end]
        own = F.filter("found", lambda k: (k["role"].bitwiseAND(F.lit(INDEXED)) > 0)
                       & F.shiftright(k["role"], SEGMENT).isin(outer))
        return F.coalesce(F.get(own, F.lit(0))["key"], F.col("id"))

    def placed_keys(k: Column) -> Column:
        """The keys of one segment, marked if it is the line's own first or last one."""
        mark = F.when(k["key"] == F.col("head"), AT_HEAD).when(k["key"] == F.col("tail"), AT_TAIL).otherwise(0)
        role = k["role"].bitwiseAND(F.lit(INDEXED | PROBED)).bitwiseOR(F.lit(AT_FAR_END))
        keys = F.when(k["common"], extended_keys(F.col("line"), k, max_edits)).otherwise(
            F.array(F.struct(k["key"].alias("key"), role.alias("role"))))
        return F.transform(keys, lambda x: F.struct(x["key"].alias("key"), x["role"].bitwiseOR(mark).alias("role")))

    keyed = (texts.select("id", "line").join(found, "id").withColumns({"head": own_key(False), "tail": own_key(True)})
             .select("id", "head", "tail", F.inline(F.flatten(F.transform("found", placed_keys))))
             .groupBy("key", "id").agg(F.bit_or("role").alias("role"), F.first("head").alias("head"), F.first("tail").alias("tail")))
    about = ["first", "id", "size", "letters", "parities", "edits"]
    near = stored(
        keyed.join(texts.select(*about), "id")
        .select("*", F.min(F.struct(*about, "role")).over(same).alias("a"), F.count("*").over(same).alias("n"))
        .where(F.col("n") > 1).drop("n"), "line_dedup")

    pairs = near.select("a", F.struct(*about, "role").alias("b")).where((F.col("a.id") != F.col("b.id")) & _may_repeat("a", "b"))
    settled = stored(_verified(pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")), texts, max_edits),
                     "line_dedup")
    still = near.withColumn("met", F.col("a.id")).drop("a").join(settled, "id", "left_anti")
    pairs = still.alias("b").join(near.drop("a").alias("a"), (F.col("a.key") == F.col("b.key")) & (F.col("a.id") != F.col("b.met"))
                                  & (F.col("a.first") < F.col("b.first")) & _meet_here("a", "b") & _may_repeat("a", "b"))
    return settled.union(_verified(pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")), texts, max_edits))


def repeated_lines(docs: DataFrame, max_edits: int | None = None) -> DataFrame:
    """``doc`` and ``line_no`` of every line of ``docs(doc, text)`` that repeats an earlier one."""
    lines = _numbered_lines(docs)
    firsts = stored(lines.groupBy("id").agg(F.min(F.struct("doc", "line_no")).alias("first")), "line_dedup")
    edited = edited_lines(lines.select("id", "line"), firsts, max_edits).withColumn("edited", F.lit(True))
    return (lines.select("doc", "line_no", "id").join(firsts.join(edited, "id", "left"), "id")
            .where(F.col("edited") | (F.struct("doc", "line_no") != F.col("first"))).select("doc", "line_no"))


def remove_repeated_lines(docs: DataFrame, max_edits: int | None = None, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """The same rows and columns, without the repeated lines, and ``n_removed_lines``."""
    doc = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")).alias("doc")
    keyed = docs.select(doc, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    whole = F.col("row").getField(text_col)
    removed = (repeated_lines(docs.select(doc, F.col(text_col).alias("text")), max_edits)
               .groupBy("doc").agg(F.collect_set("line_no").alias("removed")))
    joined = keyed.join(removed, keyed["doc"].eqNullSafe(removed["doc"]), "left")
    left = F.transform(F.array(F.split(whole, "\n")), lambda lines: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed")),
        lambda i: F.get(lines, i)))[0]
    text = F.when(F.col("removed").isNull(), whole).otherwise(F.array_join(left, "\n"))
    return joined.select(*(text.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns),
                         F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed_lines"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of the table."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)
