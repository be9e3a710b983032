"""Quality rules for documents: text statistics, and decision lists learned from labelled ones.

Everything here is Spark expressions. Learning runs small aggregates over a bounded labelled sample and
only sees counts; the rules come out as an ordered conditional expression over the statistics.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

#: Ratios that rules may test, each over the statistics of one document.
RATIOS = {
    "words": "n_words",
    "letters_per_word": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "repeated_line_share": "n_dup_lines / n_lines",
    "repeated_word_share": "n_repeat_words / n_words",
    "marks_per_word": "n_marks / n_words",
    "capital_share": "n_capitals / word_chars",
    "distinct_word_share": "n_distinct_words / n_words",
}


def text_statistics(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the statistics of each whole text to ``documents`` (null text: no words).

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (lines with a word),
    ``n_dup_lines`` (such lines equal to an earlier one), ``n_repeat_words`` (words that lie in a run of
    five words which the text has twice or more), ``n_distinct_words``, ``n_marks`` (``!`` and ``?``) and
    ``n_capitals``. Existing columns of these names are replaced; all others stay.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    base = documents.withColumns({
        "_words": F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
        "n_marks": F.regexp_count(text, F.lit("[!?]")).cast("long"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
    }).withColumn("n_words", F.size("_words").cast("long"))
    # A run's hash gives up its lowest bits to the run's position, so that plain integers can be sorted:
    # equal runs then stand side by side and still tell where they are.
    runs = """CASE WHEN n_words < 10 - 4 THEN array() ELSE sort_array(transform(sequence(0, size(_words) - 5), i ->
        shiftleft(shiftrightunsigned(xxhash64(get(_words, i), get(_words, i + 1), get(_words, i + 2),
                                              get(_words, i + 3), get(_words, i + 4)), _bits), _bits) | i)) END"""
    repeated = """sort_array(transform(filter(sequence(0, greatest(size(_runs) - 1, 0)), j ->
        coalesce(shiftrightunsigned(get(_runs, j) ^ get(_runs, j - 1), _bits) = 0, false)
        OR coalesce(shiftrightunsigned(get(_runs, j) ^ get(_runs, j + 1), _bits) = 0, false)),
        j -> get(_runs, j) & (shiftleft(1L, _bits) - 1)))"""
    covered = """aggregate(_repeated, named_struct('n', 0L, 'last', -5L),
        (a, p) -> named_struct('n', a.n + least(5L, p - a.last), 'last', p), a -> a.n)"""
    return (base.withColumn("_bits", F.length(F.bin("n_words")))
            .withColumn("_runs", F.expr(runs))
            .withColumn("_repeated", F.expr(repeated))
            .withColumns({
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": F.expr(covered),
                "n_distinct_words": F.size(F.array_distinct("_words")).cast("long"),
            }).drop("_words", "_lines", "_bits", "_runs", "_repeated"))


def fails_base(min_words: int = 10, most_repeated_percent: int = 20) -> Column:
    """Whether a document is too short or mostly repeats its own runs of words."""
    return (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))


def ratio(name: str) -> Column:
    """One of ``RATIOS``; 0 where its divisor is 0."""
    top, _, under = RATIOS[name].partition(" / ")
    value = F.col(top).cast("double")
    return F.coalesce(F.try_divide(value, F.col(under)), F.lit(0.0)) if under else value


@dataclass(frozen=True)
class Condition:
    """A ratio above a threshold, or not above it."""

    name: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return ratio(self.name) > self.threshold if self.above else ratio(self.name) <= self.threshold

    def __str__(self) -> str:
        return f"{self.name} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass
class DecisionList:
    """Conjunctions in the order they are tried; the first that holds rejects the document."""

    rules: list[list[Condition]] = field(default_factory=list)

    def rejecting_rule(self) -> Column:
        """Number (from 1) of the first rule that holds; null for documents that no rule rejects."""
        result = F.when(F.lit(False), F.lit(0))
        for number, rule in enumerate(self.rules, 1):
            holds = F.lit(True)
            for condition in rule:
                holds &= condition.column()
            result = result.when(holds, F.lit(number))
        return result

    def __str__(self) -> str:
        return "\n".join("reject if " + " and ".join(map(str, rule)) for rule in self.rules)


def learn_decision_list(labelled: DataFrame, reject: str = "reject", cuts: int = 20, most_rules: int = 8,
                        most_conditions: int = 3, least_precision: float = 0.9, least_cover: int = 10) -> DecisionList:
    """Learn rules that reject bad documents by sequential covering.

    ``labelled`` has the statistics of ``text_statistics`` and the boolean column ``reject``; rows without
    a label are left out. Two thirds of the rows grow a rule, condition by condition, each time by the
    threshold with the highest gain; the rest prunes its last conditions and judges it. Learning ends when
    a rule rejects less than ``least_precision`` rightly there, or fewer than ``least_cover`` documents.
    Without rows of both kinds the list is empty and rejects nothing.
    """
    names = list(RATIOS)
    rows = labelled.where(F.col(reject).isNotNull()).select(
        F.col(reject).alias("bad"), F.array(*map(ratio, names)).alias("values"),
        (F.pmod(F.xxhash64("n_words", "word_chars", "n_symbols", "n_capitals"), F.lit(3)) > 0).alias("grows"))
    # Texts are measured in as many tasks as their scan has; only then do the few rows move into a few files.
    rows = materialize(materialize(rows, "labelled-texts").coalesce(8), "labelled-statistics")
    shares = F.array(*[F.lit((i + 0.5) / cuts) for i in range(cuts)])
    found = rows.groupBy("bad").agg(*[
        F.percentile_approx(F.col("values")[i], shares, 1000).alias(name) for i, name in enumerate(names)]).collect()
    if len(found) < 2:
        return DecisionList()
    thresholds = {n: sorted({x for r in found for x in r[n]}) for n in names}
    # Rows become bin numbers, so that one count by ratio and bin tells the effect of every threshold.
    binned = materialize(rows.select("bad", "grows", F.array(*[
        _thresholds_below(F.col("values")[i], thresholds[n]) for i, n in enumerate(names)]).alias("bins")), "labelled-bins")

    def holds(rule: list[tuple[int, bool, int]]) -> Column:
        result = F.lit(True)
        for i, above, cut in rule:
            result &= F.col("bins")[i] > cut if above else F.col("bins")[i] <= cut
        return result

    learned, left = DecisionList(), binned
    for _ in range(most_rules):
        rule: list[tuple[int, bool, int]] = []
        while len(rule) < most_conditions:
            counts = (left.where("grows").where(holds(rule)).select("bad", F.posexplode("bins").alias("i", "bin"))
                      .groupBy("i", "bin").agg(F.count_if("bad").alias("p"), F.count_if(~F.col("bad")).alias("n")).collect())
            best = _best_condition(counts, thresholds, names, least_cover)
            if best is None:
                break
            rule.append(best[0])
            if not best[1]:
                break
        if not rule:
            break
        judged = left.where(~F.col("grows")).agg(*[
            F.count_if(holds(rule[:k]) & (F.col("bad") == bad)) for k in range(1, len(rule) + 1) for bad in (True, False)]).first()
        worth = [((judged[2 * k] + 1) / (judged[2 * k] + judged[2 * k + 1] + 2), k + 1) for k in range(len(rule))]
        precision, size = max(worth, key=lambda w: (round(w[0], 3), -w[1]))
        if precision < least_precision or 3 * judged[2 * size - 2] < least_cover:
            break
        rule = rule[:size]
        learned.rules.append([Condition(names[i], above, thresholds[names[i]][cut]) for i, above, cut in rule])
        left = left.where(~holds(rule))
    return learned


def _thresholds_below(value: Column, thresholds: list[float]) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, thresholds)), lambda t: t < value))


def _best_condition(counts: list, thresholds: dict, names: list[str],
                    least_cover: int) -> tuple[tuple[int, bool, int], int] | None:
    """The threshold with the highest gain, and how many good documents it would still reject."""
    bad_in = {(r.i, r.bin): r.p for r in counts}
    good_in = {(r.i, r.bin): r.n for r in counts}
    all_bad = sum(r.p for r in counts if r.i == 0)
    all_good = sum(r.n for r in counts if r.i == 0)
    if not all_bad or not all_good:
        return None
    before = log2(all_bad / (all_bad + all_good))
    best, most = None, 0.0
    for i, name in enumerate(names):
        bad = good = 0
        for cut in range(len(thresholds[name])):
            bad += bad_in.get((i, cut), 0)
            good += good_in.get((i, cut), 0)
            for above, p, n in ((False, bad, good), (True, all_bad - bad, all_good - good)):
                gain = p * (log2(p / (p + n)) - before) if p >= least_cover else 0.0
                if gain > most:
                    best, most = ((i, above, cut), n), gain
    return best


def labelled_sample(statistics_of: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> DataFrame:
    """Statistics of at most ``most_rows`` labelled documents, drawn by the hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (0: reject). The bound on the sample is also what makes it
    safe to send its ids to every task.
    """
    some = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("_q"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows).select("doc_id", (F.col("_q") == 0).alias("reject")))
    texts = statistics_of.select("doc_id", "text").join(F.broadcast(some), "doc_id")
    return text_statistics(texts).drop("text")


def judge_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add to each document its statistics, ``base_failed``, ``rule`` and ``kept``.

    A document is kept if it passes the base rules and no learned rule rejects it; ``rule`` is the number
    of the learned rule that does. Documents without text fail. Rows that repeat are judged alike.
    """
    learned = learn_decision_list(labelled_sample(documents, labels))
    judged = text_statistics(documents).withColumns({"base_failed": fails_base(), "rule": learned.rejecting_rule()})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that ``judge_documents`` keeps, with their columns as they came."""
    # The whole row travels beside the statistics, so that no column of the documents is taken for one.
    judged = judge_documents(documents.select(F.struct("*").alias("_row"), "doc_id", "text"), labels)
    # A filter would be moved below the statistics, which then run anew for every use; a generator stays put.
    return judged.select(F.explode(F.when(F.col("kept"), F.array("_row"))).alias("_row")).select("_row.*")
