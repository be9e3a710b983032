"""Finding and masking secrets in texts with Spark expressions only.

Fixed patterns find assignments such as ``token = ...``, access keys and long hexadecimal strings. Other
random-looking strings are found by a battery of randomness tests. Keys are drawn evenly from their
alphabet; names, paths and numbers are not, and fail at least one test. Short strings give the tests
little to go on, so each length and alphabet gets its own limit: the lowest one at which at most 5 % of
the strings it lets through would not be random, as estimated over the whole corpus. The estimate starts from
a number of random strings assumed beforehand, which the corpus outweighs gradually: where it has few strings,
the limit is one that 1 in 40 random strings or fewer miss.

All steps take time in proportion to the length of a text and to the number of strings found in it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Kind, pattern, the group whose length counts, and the least length.
PATTERNS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: Strings worth testing: 20 or more characters of base64 or base64url, with a digit or with both capitals and small letters.
CANDIDATE = (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9]|[a-z+/_=-]*+[A-Z][A-Z+/_=-]*+[a-z]|[a-z+/_=-]*[a-z][+/_=-]*+[A-Z])"
             r"[A-Za-z0-9+/_=-]{20,}")
#: Alphabets and the strings drawn from them; the first that fits counts. Capitals and digits are tested in lower case.
ALPHABETS = (
    ("0123456789abcdef", "^([0-9a-f]+|[0-9A-F]+)$"),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "^[A-Z2-7]+$"),
    ("abcdefghijklmnopqrstuvwxyz0123456789", "^([a-z0-9]+|[A-Z0-9]+)$"),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", "^[A-Za-z0-9]+$"),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", ""),
)
#: Least ``p`` of any secret, and the random strings assumed for each kind before any are counted.
LEAST_P, ASSUMED = 0.01, 2000
SPAN = "array<struct<start:int,rank:int,kind:string,end:int>>"


def _by_alphabet(value: Callable[[str], object]) -> str:
    """SQL for what ``value`` gives for the alphabet of ``t.k`` characters."""
    return f"CASE t.k {' '.join(f'WHEN {len(a)} THEN {value(a)}' for a, _ in ALPHABETS)} END"


def _part_sizes(alphabet: str) -> str:
    """How many characters fall in each eighth of the alphabet."""
    parts = Counter(place * 8 // len(alphabet) for place in range(len(alphabet)))
    return f"array({', '.join(f'{parts[b]}D' for b in range(8))})"


def _classes(alphabet: str) -> list[int]:
    """How many capitals, small letters, digits and signs the alphabet has."""
    return [sum(map(test, alphabet)) for test in (str.isupper, str.islower, str.isdigit, lambda c: not c.isalnum())]


def _same_class(alphabet: str, power: int) -> str:
    """The chance that ``power`` characters drawn in a row are of one class."""
    return f"{sum((n / len(alphabet)) ** power for n in _classes(alphabet)):.9f}D"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(items: Column, first: int, step: Callable[[Column, Column], Column], part: int = 64) -> Column:
    """The whole number before each item of an array, where ``step`` turns it into the one after the item.

    Aggregates copy what they gather at each step, so items are taken in parts: once for the number before
    each part, and once for those within it.
    """
    def gathered(over: Column, start: Column, after: Callable[[Column, Column], Column]) -> Column:
        return F.aggregate(
            over, F.struct(start.alias("now"), F.array().cast("array<int>").alias("all")),
            lambda acc, item: F.struct(after(acc["now"], item).alias("now"), F.concat(acc["all"], F.array(acc["now"])).alias("all")),
            lambda acc: acc["all"])

    parts = F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / part).cast("int")), lambda i: F.slice(items, i * part + 1, part))
    numbers = bound(parts, lambda all_parts: F.flatten(F.zip_with(
        all_parts, gathered(all_parts, F.lit(first), lambda now, some: F.aggregate(some, now, step)),
        lambda some, now: gathered(some, now, step))))
    return F.when(F.size(items) > 0, numbers).otherwise(F.array().cast("array<int>"))


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches with their places in code points, and how many characters ``group`` has in each."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    # What lies between matches gives their places: regular expressions return no offsets here.
    parts = F.transform(
        F.filter(F.arrays_zip(found.alias("match"), counted.alias("counted"), F.split(text, pattern, -1).alias("gap")),
                 lambda p: p["match"].isNotNull()),
        lambda p: F.struct(p["match"], F.length(p["match"]).alias("n"), F.length(p["counted"]).alias("counted"), F.length(p["gap"]).alias("gap")))
    walked = bound(parts, lambda all_parts: F.zip_with(
        all_parts, running(all_parts, 0, lambda at, p: at + p["gap"] + p["n"]), lambda p, at: F.struct(
            (at + p["gap"]).alias("start"), (at + p["gap"] + p["n"]).alias("end"), p["match"], p["counted"])))
    return F.when(text.rlike(pattern), walked).otherwise(
        F.array().cast("array<struct<start:int,end:int,match:string,counted:int>>"))


def _spans(text: Column, pattern: str, kind: str, rank: int, group: int = 0, least: int = 0) -> Column:
    """Places of all matches whose ``group`` has ``least`` characters."""
    return F.transform(F.filter(_matches(text, pattern, group), lambda m: m["counted"] >= least), lambda m: F.struct(
        m["start"], F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), m["end"]))


#: Each step sees what the one before it added to the candidates; n is the length without padding.
TESTS = (
    # The alphabet, and the characters as places in it.
    f"""transform(c, t -> named_struct('start', t.start, 'end', t.end, 'string', t.string, 'k', t.k, 'v', transform(
        filter(split(t.bare, ''), x -> x != ''), x -> instr({_by_alphabet(lambda a: f"'{a}'")}, x) - 1),
        'same', length(t.bare) - length(regexp_replace(t.bare,
            '[A-Z](?=[A-Z])|[a-z](?=[a-z])|[0-9](?=[0-9])|[+/](?=[+/])', ''))))""",
    # Chi-squared of eight parts of the alphabet; runs in its upper and lower half; serial products.
    f"""transform(c, t -> named_struct('start', t.start, 'end', t.end, 'string', t.string, 'k', t.k, 'n', size(t.v), 'same', t.same,
        'chi', aggregate(sequence(0, 7), 0D, (a, b) -> a + pow(size(filter(t.v, x -> x * 8 div t.k = b)), 2)
            / get({_by_alphabet(_part_sizes)}, b)) * t.k / size(t.v) - size(t.v),
        'high', size(filter(t.v, x -> x >= t.k div 2)),
        'runs', 1 + size(filter(sequence(1, size(t.v) - 1), i ->
            (get(t.v, i) >= t.k div 2) != (get(t.v, i - 1) >= t.k div 2))),
        'serial', aggregate(sequence(1, size(t.v) - 1), 0D, (a, i) ->
            a + (get(t.v, i) - (t.k - 1) / 2D) * (get(t.v, i - 1) - (t.k - 1) / 2D)) * 12 / (t.k * t.k - 1)))""",
    # Each as a standard normal value; chi-squared with 7 degrees by the cube-root rule. The last one counts
    # neighbours of one class, such as two small letters: words and joined names have more than random strings.
    f"""transform(c, t -> named_struct('start', t.start, 'end', t.end, 'string', t.string, 'k', t.k, 'n', t.n, 'z', array(
        (cbrt(t.chi / 7) - (1 - 2 / 63D)) / sqrt(2 / 63D),
        coalesce(try_divide(abs(t.runs - 1 - 2D * t.high * (t.n - t.high) / t.n), sqrt(greatest(0D,
            (2D * t.high * (t.n - t.high) / t.n) * (2D * t.high * (t.n - t.high) / t.n - 1) / (t.n - 1)))), 9D),
        abs(t.serial) / sqrt(t.n - 1D),
        (t.same - (t.n - 1) * {_by_alphabet(lambda a: _same_class(a, 2))}) / sqrt(
            (t.n - 1) * {_by_alphabet(lambda a: _same_class(a, 2))} + 2 * (t.n - 2) * {_by_alphabet(lambda a: _same_class(a, 3))}
            - (3 * t.n - 5) * pow({_by_alphabet(lambda a: _same_class(a, 2))}, 2)))))""",
    # Upper tails (logistic approximation of the normal curve), doubled for the two-sided tests.
    """transform(c, t -> named_struct('start', t.start, 'end', t.end, 'string', t.string, 'k', t.k, 'n', t.n, 'x', aggregate(
        sequence(0, 3), 0D, (a, i) -> a - ln(greatest(1e-15, CASE WHEN i IN (1, 2) THEN 2 ELSE 1 END / (1 + exp(least(300D,
            1.5976 * greatest(-8D, get(t.z, i)) + 0.070566 * pow(greatest(-8D, get(t.z, i)), 3)))))))))""",
    # Fisher's method for four tests.
    """transform(c, t -> named_struct('start', t.start, 'end', t.end, 'string', t.string, 'k', t.k, 'band',
        CASE WHEN t.n < 28 THEN 20 WHEN t.n < 40 THEN 28 WHEN t.n < 64 THEN 40 ELSE 64 END,
        'p', exp(-t.x) * (1 + t.x + t.x * t.x / 2 + t.x * t.x * t.x / 6)))""",
)


def _with_candidates(documents: DataFrame, text: Column, column: str) -> DataFrame:
    """Add the candidate strings of each text with their alphabet, length band and ``p``.

    For strings drawn evenly from their alphabet ``p`` is spread over 0 to 1; for others it is near 0.
    """
    tokens = F.transform(_matches(text, CANDIDATE), lambda m: F.struct(
        m["start"], m["end"], F.xxhash64(m["match"]).alias("string"), F.translate(m["match"], "-_=", "+/").alias("bare")))
    fitting = " ".join(f"WHEN t.bare RLIKE '{pattern}' THEN {len(a)}" for a, pattern in ALPHABETS)
    alphabet = f"""filter(transform(c, t -> named_struct('start', t.start, 'end', t.end, 'string', t.string,
        'k', CASE {fitting} END,
        'bare', CASE WHEN t.bare RLIKE '^[0-9A-F]+$' OR t.bare RLIKE '^[A-Z0-9]+$' AND NOT t.bare RLIKE '^[A-Z2-7]+$'
            THEN lower(t.bare) ELSE t.bare END)),
        t -> length(t.bare) >= 20)"""
    result = documents.withColumn(column, tokens)
    for step in (alphabet, *TESTS):
        result = result.withColumn(column, F.expr(step.replace("(c, t ->", f"({column}, t ->")))
    return result


@dataclass(frozen=True)
class RandomnessLimits:
    """Least ``p`` of a secret, by alphabet size and length band; ``LEAST_P`` for all others."""

    limits: dict[tuple[int, int], float]

    def passes(self, candidate: Column) -> Column:
        least = F.lit(LEAST_P)
        for (k, band), limit in sorted(self.limits.items()):
            least = F.when((candidate["k"] == k) & (candidate["band"] == band), limit).otherwise(least)
        return candidate["p"] >= least


def learn_limits(documents: DataFrame, text_column: str = "text", false_share: float = 0.05) -> RandomnessLimits:
    """Set the limits from all candidate strings of a corpus; copies of a string count once.

    Of random strings half have a ``p`` above 0.5, where others hardly ever come. Twice their number is
    thus the number of random strings, and what exceeds their even spread at lower ``p`` is not random.
    ``ASSUMED`` evenly spread strings are added to each kind.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = _with_candidates(documents.select(text_column), text, "_c").select(F.explode(F.transform("_c", lambda c: F.struct(
        c["string"].alias("string"), c["k"].alias("k"),
        c["band"].alias("band"), F.least(F.floor(c["p"] * 100), F.lit(99)).alias("percent")))).alias("t")).select("t.*")
    counts = found.where(F.col("percent") >= 100 * LEAST_P).distinct().groupBy("k", "band", "percent").agg(
        F.count("*").alias("n"))
    one = Window.partitionBy("k", "band")
    # Between two percents that occur, the lowest limit lets the same strings through as the highest.
    low = F.lag("percent", 1, round(100 * LEAST_P) - 1).over(one.orderBy("percent")) + 1
    passing = counts.select(
        "k", "band", low.alias("percent"), F.sum("n").over(one.orderBy(F.desc("percent"))).alias("passing"),
        (2 * F.sum(F.when(F.col("percent") >= 50, F.col("n")).otherwise(0)).over(one)).alias("random"))
    even = 1 - F.col("percent") / 100
    false = 1 - (F.col("random") + ASSUMED) * even / (F.col("passing") + ASSUMED * even)
    limits = passing.where(false <= false_share).groupBy("k", "band").agg(F.min("percent").alias("percent"))
    return RandomnessLimits({(r.k, r.band): r.percent / 100 for r in limits.collect()})


def find_secrets(documents: DataFrame, limits: RandomnessLimits | None = None, text_column: str = "text") -> DataFrame:
    """Add ``base_spans`` and ``secret_spans`` to each document.

    Both hold structs of ``start``, ``rank``, ``kind`` and ``end`` in text order, in code points with an
    exclusive end. ``base_spans`` are the matches of ``PATTERNS``, without overlaps within a kind;
    ``secret_spans`` also has the random strings (kind ``random``) that touch none of them. Null and empty
    texts have no spans; rows that repeat are searched alike. Existing columns of these names are replaced.
    """
    limits = learn_limits(documents, text_column) if limits is None else limits
    text = F.coalesce(F.col(text_column), F.lit(""))
    base = F.concat(*[_spans(text, pattern, kind, rank, group, least)
                      for rank, (kind, pattern, group, least) in enumerate(PATTERNS)])
    found = _with_candidates(documents.withColumn("base_spans", F.array_sort(base)), text, "_candidates")
    random = F.transform(F.filter("_candidates", limits.passes), lambda c: F.struct(
        c["start"].alias("start"), F.lit(3).alias("rank"), F.lit("random").alias("kind"), c["end"].alias("end")))
    both = found.withColumn("secret_spans", F.array_sort(F.concat("base_spans", random))).drop("_candidates")
    return both.withColumn("secret_spans", _without_touching("secret_spans"))


def _without_touching(spans: str) -> Column:
    """Sorted spans without the random strings that overlap a fixed pattern's.

    Going forward, the farthest end of a pattern tells which random strings start too early; going
    backward, the start of the next pattern tells which ones end too late.
    """
    is_base = lambda s: s["rank"] < 3
    known = lambda spans: F.filter(spans, lambda s: s.isNotNull())
    forward = lambda all_spans: known(F.zip_with(
        all_spans, running(all_spans, 0, lambda reach, s: F.when(is_base(s), F.greatest(reach, s["end"])).otherwise(reach)),
        lambda s, reach: F.when(is_base(s) | (s["start"] >= reach), s)))
    backward = lambda all_spans: known(F.zip_with(
        all_spans, running(all_spans, 2**31 - 1, lambda following, s: F.when(is_base(s), s["start"]).otherwise(following)),
        lambda s, following: F.when(is_base(s) | (s["end"] <= following), s)))
    some_of_both = F.exists(spans, lambda s: ~is_base(s)) & F.exists(spans, is_base)
    return F.when(some_of_both, F.reverse(bound(F.reverse(forward(F.col(spans))), backward))).otherwise(F.col(spans))


def spans_text(column: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(documents: DataFrame, mask: str = "[secret]", text_column: str = "text") -> DataFrame:
    """Replace every secret in the texts; spans that overlap share one mask. Other texts stay as they are."""
    text = F.col(text_column)
    found = find_secrets(documents, text_column=text_column)
    # The text before each secret that does not overlap the one before it, and the text after the last one.
    end = F.struct(F.length(text).alias("start"), F.lit(9).alias("rank"), F.lit("").alias("kind"), F.length(text).alias("end"))
    gaps = bound(F.concat("secret_spans", F.array(end)), lambda spans: F.filter(F.zip_with(
        spans, running(spans, 0, lambda at, s: F.greatest(at, s["end"])),
        lambda s, at: F.when(s["start"] >= at, F.struct(at.alias("start"), s["start"].alias("end")))), lambda g: g.isNotNull()))
    # Cutting a long text for each secret would walk through all of it each time, so it is first cut for groups of them.
    groups = F.transform(F.sequence(F.lit(0), F.floor((F.size("_gaps") - 1) / 256).cast("int")), lambda i: F.slice("_gaps", i * 256 + 1, 256))
    cut = F.transform(groups, lambda g: F.struct(g.alias("gaps"), F.get(g, F.lit(0))["start"].alias("from"), F.substring(
        text, F.get(g, F.lit(0))["start"] + 1, F.element_at(g, -1)["end"] - F.get(g, F.lit(0))["start"]).alias("text")))
    pieces = F.flatten(F.transform("_cut", lambda c: F.transform(c["gaps"], lambda g: F.substring(
        c["text"], g["start"] - c["from"] + 1, g["end"] - g["start"]))))
    found = found.withColumn("_gaps", F.when(F.size("secret_spans") > 0, gaps)).withColumn("_cut", cut)
    written = F.array_join(pieces, mask)
    return found.withColumn(text_column, F.when(F.size("secret_spans") > 0, written).otherwise(text)).drop(
        "base_spans", "secret_spans", "_gaps", "_cut")
