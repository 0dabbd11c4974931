"""Finds credentials in texts: known shapes, and strings too random to be prose."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = (r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGNED_LENGTH = 8
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_RUN = r"[0-9a-f]{32,}"

#: Digests of files, as in integrity attributes; in base64 they may hold slashes.
DIGEST = (r"sha256-(?:[0-9A-Fa-f]{64}|[A-Za-z0-9+/_-]{43})|sha384-(?:[0-9A-Fa-f]{96}|[A-Za-z0-9+/_-]{64})"
          r"|sha512-(?:[0-9A-Fa-f]{128}|[A-Za-z0-9+/_-]{86})")
#: Strings that may hold a credential of any character class.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"

#: Strings that look random but are no secrets: placeholders, samples and digests of files.
ALLOWED = r"(?i)example|sample|placeholder|changeme|dummy|redacted|^sha(?:256|384|512)-|x{6}|0{8}|(?:0123456789|abcdefghij)"


@dataclass(frozen=True)
class CharacterClass:
    """Strings over ``alphabet`` whose windows of ``window`` characters reach ``bits`` of entropy.

    Shorter strings are held to ``short_bits`` in ``SHORT_WINDOW`` characters.  A
    string must also match ``holds``, which tells keys from words and numbers.
    """

    kind: str
    alphabet: str
    pattern: str
    window: int
    bits: float
    short_bits: float
    holds: str


SHORT_WINDOW = 20
#: Characters of a part in which a string is looked at.
PART = 128
_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
_UPPER = _LOWER.upper()
#: About 1 in 100 random strings as long as the window stays below its threshold, or
#: fewer.  Strings of letters in one case, and those without a digit beside a letter, are taken for words.
CLASSES = (
    CharacterClass("upper_hex", _DIGITS + "ABCDEF", r"[0-9A-F]{20,}", 32, 3.3, 2.84, r"^.{32}|^(?=.*[0-9]).*[A-F]"),
    CharacterClass("base64", _DIGITS + _LOWER + _UPPER + "+/_-", r"[A-Za-z0-9+/_-]{20,}", 32, 4.2, 3.58,
                   r"^(?=.*[a-z])(?=.*[A-Z]).*(?:[A-Za-z][0-9]|[0-9][A-Za-z])"),
    CharacterClass("mixed_hex", _DIGITS + "ABCDEFabcdef", r"[0-9A-Fa-f]{20,}", 32, 3.48, 2.84, r"^(?=.*[0-9]).*[a-f]"),
    CharacterClass("lower_digits", _DIGITS + _LOWER, r"[a-z0-9]{20,}", 32, 3.85, 3.34, r"^(?=.*[0-9]).*[g-z]"),
    CharacterClass("upper_digits", _DIGITS + _UPPER, r"[A-Z0-9]{20,}", 32, 3.85, 3.34, r"^(?=.*[0189]).*[G-Z]"),
    CharacterClass("base32", _DIGITS + _UPPER, r"[A-Z0-9]{20,}", 32, 3.77, 3.28, r"^(?=.*[2-7])(?=.*[G-Z])[A-Z2-7]+$"),
)


def spans_of(text: Column, pattern: str, order: int) -> Column:
    """``start, kind, end, value`` of each match, in code points with the end exclusive.

    Positions are running lengths of the matches and of what lies between them, so
    no part of the text is measured twice.
    """
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>").alias("spans"))

    def place(state: Column, part: Column) -> Column:
        found = state["at"] + F.length(part["between"])
        end = found + F.length(part["value"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(
            found.alias("start"), F.lit(order).alias("kind"), end.alias("end"), part["value"].alias("value")))).alias("spans"))

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.filter(F.arrays_zip(between.alias("between"), matches.alias("value")), lambda part: part["value"].isNotNull())
    return F.when(text.rlike(pattern), F.aggregate(parts, start, place)["spans"]).otherwise(start["spans"])


def join_stretches(stretches: Column) -> Column:
    """Stretches in order, those that touch or overlap as one."""
    none = F.array().cast("array<struct<start:int,end:int>>")

    def whole(state: Column) -> Column:
        return F.when(state["end"] < 0, state["done"]).otherwise(F.concat(state["done"], F.array(F.struct(state["start"], state["end"]))))

    def add(state: Column, one: Column) -> Column:
        apart = one["start"] > state["end"]
        return F.struct(F.when(apart, whole(state)).otherwise(state["done"]).alias("done"),
                        F.when(apart, one["start"]).otherwise(state["start"]).alias("start"), one["end"].alias("end"))

    return F.aggregate(stretches, F.struct(none.alias("done"), F.lit(-1).alias("start"), F.lit(-1).alias("end")), add, whole)


def random_windows(value: Column, kind: CharacterClass) -> Column:
    """``start, end`` of the stretches of ``value`` covered by windows of high entropy.

    A long string is cut into parts that overlap by a window less one character, so
    every window lies in one part and time grows with the length alone.
    """
    cut = rf"(?s)(.{{1,{PART}}})(?=(.{{0,{kind.window - 1}}}))"
    parts = F.zip_with(F.regexp_extract_all(value, F.lit(cut), F.lit(1)), F.regexp_extract_all(value, F.lit(cut), F.lit(2)), lambda a, b: F.concat(a, b))

    def windows(part: Column, at: Column) -> Column:
        found = F.transform(windows_of_part(part, kind), lambda w: F.struct((w["start"] + at * PART).alias("start"), (w["end"] + at * PART).alias("end")))
        return F.when((at == 0) | (F.length(part) >= kind.window), found).otherwise(F.array().cast("array<struct<start:int,end:int>>"))

    return join_stretches(F.flatten(F.transform(parts, windows)))


def windows_of_part(value: Column, kind: CharacterClass) -> Column:
    """As ``random_windows`` for a string of bounded length; each window stands for itself.

    The window slides by one character at a time.  Each step changes two counts
    and their two terms of the sum of n * log2(n), from which the entropy follows.
    """
    def by_length(whole: float, short: float) -> Column:
        return F.when(F.length(value) >= kind.window, F.lit(whole)).otherwise(F.lit(short))

    size = by_length(kind.window, SHORT_WINDOW)
    limit = by_length(kind.window * (math.log2(kind.window) - kind.bits), SHORT_WINDOW * (math.log2(SHORT_WINDOW) - kind.short_bits))
    terms = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(kind.window + 2)))
    places = F.transform(F.split(value, ""), lambda c: F.call_function("locate", c, F.lit(kind.alphabet)))

    def step(state: Column, coming: Column) -> Column:
        width, i = state["width"], state["i"]
        going = F.when(i >= width, F.get(state["places"], i - width)).otherwise(0)
        counts = state["counts"]
        more = F.element_at(counts, coming)
        less = F.when(going > 0, F.element_at(counts, F.greatest(going, F.lit(1)))).otherwise(0)
        total = F.when(coming == going, state["total"]).otherwise(
            state["total"] + F.get(terms, more + 1) - F.get(terms, more)
            + F.when(going > 0, F.get(terms, less - 1) - F.get(terms, less)).otherwise(0.0))
        moved = F.when(coming == going, counts).otherwise(F.transform(
            counts, lambda n, at: n + (at + 1 == coming).cast("int") - (at + 1 == going).cast("int")))
        return F.struct(moved.alias("counts"), total.alias("total"), F.concat(state["totals"], F.array(total)).alias("totals"),
                        width.alias("width"), (i + 1).alias("i"), state["places"].alias("places"))

    first = F.struct(F.array_repeat(F.lit(0), len(kind.alphabet)).alias("counts"), F.lit(0.0).alias("total"), F.array().cast("array<double>").alias("totals"),
                     size.alias("width"), F.lit(0).alias("i"), places.alias("places"))
    ends = F.aggregate(places, first, step, lambda s: F.transform(s["totals"], lambda total, i: F.struct(total.alias("total"), (i + 1).alias("end"))))
    return F.transform(F.filter(ends, lambda w: (w["end"] >= size) & (w["total"] <= limit)),
                       lambda w: F.struct((w["end"] - size).alias("start"), w["end"].alias("end")))


def blank_out(value: Column, start: Column, spans: Column) -> Column:
    """``value``, which stands at ``start``, with blanks where ``spans`` cover it."""

    def blank(rest: Column, span: Column) -> Column:
        first = F.greatest(span["start"] - start, F.lit(0))
        length = F.least(span["end"] - start, F.length(value)) - first
        return F.when(length > 0, F.overlay(rest, F.repeat(F.lit(" "), length), first + 1, length)).otherwise(rest)

    return F.aggregate(spans, value, blank)


def blank_allowed(value: Column, allowed: str) -> Column:
    """``value`` with blanks for the parts between slashes that match ``allowed``."""
    return F.array_join(F.transform(F.split(value, "/"), lambda part: F.when(
        part.rlike(allowed), F.repeat(F.lit(" "), F.length(part))).otherwise(part)), "/")


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 classes: tuple[CharacterClass, ...] = CLASSES, allowed: str = ALLOWED) -> DataFrame:
    """One row per document with the credentials found in its whole text.

    Returns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``.  The base
    kinds are assignments to a name such as "password" (8 or more characters),
    access keys, and runs of 32 or more hex digits.  Added to them are stretches
    of high entropy, one kind per character class, in strings of 20 or more
    characters.  Base spans, digests and the parts between slashes that match
    ``allowed`` are cut out of a string, and what remains is scanned.  A stretch
    that is random for several classes is listed under each.  ``spans`` lists
    kind:start:end by start and kind; ``base_sha256`` is the digest of the base
    kinds' list.  Null and empty texts have no spans.  Rows are judged one by one, so repeated rows
    give repeated results and other columns play no part.
    """
    names = F.array(*map(F.lit, ["assign", "access", "hex", *(c.kind for c in classes)]))
    text = F.col("text")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def place_only(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))

    def assigned(span: Column) -> Column:
        return F.length(F.regexp_extract(span["value"], ASSIGNMENT, 1)) >= ASSIGNED_LENGTH

    placed = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select(
        "doc_id", place_only(F.filter(spans_of(text, ASSIGNMENT, 0), assigned)).alias("assign"),
        place_only(spans_of(text, ACCESS_KEY, 1)).alias("access"), place_only(spans_of(text, HEX_RUN, 2)).alias("hex"),
        place_only(spans_of(text, DIGEST, 3)).alias("digest"), spans_of(text, CANDIDATE, 3).alias("candidate"))
    based = placed.withColumn("base", F.array_sort(F.concat("assign", "access", "hex")))

    def remaining(span: Column) -> Column:
        return F.struct(span["start"].alias("start"), blank_allowed(
            blank_out(span["value"], span["start"], F.concat("base", "digest")), allowed).alias("value"))

    def random_parts(kind: CharacterClass, order: int) -> Column:
        def strings(rest: Column) -> Column:
            return F.transform(spans_of(rest["value"], kind.pattern, order), lambda s: F.struct(
                (rest["start"] + s["start"]).alias("start"), s["value"].alias("value")))

        def windows(string: Column) -> Column:
            return F.transform(random_windows(string["value"], kind), lambda w: F.struct(
                (string["start"] + w["start"]).alias("start"), F.lit(order).alias("kind"), (string["start"] + w["end"]).alias("end")))

        return F.flatten(F.transform(F.filter(
            F.flatten(F.transform("rest", strings)), lambda s: s["value"].rlike(kind.holds)), windows))

    return based.withColumn("rest", F.transform("candidate", remaining)).select(
        "doc_id", F.size("assign").cast("bigint").alias("n_assign"), F.size("access").cast("bigint").alias("n_access"),
        F.size("hex").cast("bigint").alias("n_hex"), F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(F.array_sort(F.concat("base", *(random_parts(c, 3 + i) for i, c in enumerate(classes))))).alias("spans"))
