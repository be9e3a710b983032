"""How far the sources of a language differ in their words, and by which words.

Every source has a smoothed share of each term. The distance of two sources adds up a term-wise divergence
over all terms, also those that one or both of them lack. Most terms occur in few sources, so that sum is
built from what it would be if no source had any term, plus corrections for the terms they do have.
Corrections for terms that both have come from a frequent-pattern tree: each term is a row of its sources
with their shares, ordered by source, and rows with the same start share a path. A node then settles the
correction with each of its ancestors once for all terms below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.coded_words import coded_words
from paddock.llm.storage import materialize

#: Bytes of terms: A-Z, a-z and everything beyond ASCII.
TERM = np.arange(256) >= 128
TERM[[*range(65, 91), *range(97, 123)]] = True
#: Shares are whole billionths.
UNIT = 1_000_000_000
#: Parts that the terms of a language are dealt over where they meet all its sources.
PARTS = 64
#: Nodes a task keeps before it settles its tree and starts a new one.
MOST_NODES = 1 << 20


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of each term by lang and source, added up per task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, source = batch["lang"].dictionary_encode(), batch["source"].dictionary_encode()
            sources = len(source.dictionary)
            groups = lang.indices.to_numpy().astype(np.int64) * sources + source.indices.to_numpy()
            for row, block in coded_words(batch["text"], TERM):
                wide = max(len(block.words), 1)
                key, n = np.unique(block.texts * wide + block.codes, return_counts=True)
                text, code = np.divmod(key, wide)
                key = groups[row + text] * wide + code
                order = np.argsort(key, kind="stable")
                key, n = key[order], n[order]
                opens = np.flatnonzero(np.diff(key, prepend=-1))
                group, code = np.divmod(key[opens], wide)
                yield pa.RecordBatch.from_arrays(
                    [lang.dictionary.take(pa.array(group // sources)), source.dictionary.take(pa.array(group % sources)),
                     block.words.take(pa.array(code)).cast(pa.string()),
                     pa.array(np.add.reduceat(n, opens) if len(opens) else opens),
                     pa.array(np.diff(np.append(opens, len(key))))], ["lang", "source", "term", "n", "docs"])

    return docs.mapInArrow(count, "lang string, source string, term string, n long, docs long").groupBy(
        "lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column | str, total: Column | str, terms: Column | str) -> Column:
    """The smoothed share of a term with ``n`` of ``total`` occurrences, in units from 1; null without terms."""
    return F.expr(f"1 + (CAST({UNIT} AS DECIMAL(10, 0)) * CAST({n} + 2 AS DECIMAL(20, 0))) "
                  f"div CAST(nullif({total} + 2 * {terms}, 0) AS DECIMAL(20, 0))").cast("long")


def divergence(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def shared_term_corrections(rows: DataFrame) -> DataFrame:
    """What terms that both sources of a pair have add to their distance: ``lang``, ``a``, ``b``, ``value``.

    ``rows`` has ``lang``, ``path`` (array of source number, share, and share without occurrences, by
    source number) and ``terms``, the number of terms with that path. Rows come sorted into ranges, so each
    task holds neighbouring branches of the tree.
    """

    def settle(lang: str, nodes: list[tuple], above: list[int], terms: list[int]) -> pa.RecordBatch:
        for node in range(len(nodes) - 1, -1, -1):  # children stand behind their parents
            if above[node] >= 0:
                terms[above[node]] += terms[node]
        source, p, none = (np.array(x, np.int64) for x in zip(*nodes))
        up, times = np.array(above), np.array(terms, np.int64)
        node, other = np.flatnonzero(up >= 0), up[up >= 0]
        f = lambda x, y: (x - y) ** 2 // (x + y)
        keys, values = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(node):
            x, x0, y, y0 = p[node], none[node], p[other], none[other]
            value = times[node] * (f(x, y) - f(x, y0) - f(x0, y) + f(x0, y0))
            key, at = np.unique(source[other] << 32 | source[node], return_inverse=True)
            total = np.zeros(len(key), np.int64)
            np.add.at(total, at, value)
            keys.append(key)
            values.append(total)
            on = up[other] >= 0
            node, other = node[on], up[other[on]]
        keys, values = np.concatenate(keys), np.concatenate(values)
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys >> 32),
                                           pa.array(keys & (2**32 - 1)), pa.array(values)], ["lang", "a", "b", "value"])

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, path, nodes, above, terms = None, [], [], [], []
        for batch in batches:
            for row in batch.to_pylist():
                if nodes and (row["lang"] != lang or len(nodes) > MOST_NODES):
                    yield settle(lang, nodes, above, terms)
                    path, nodes, above, terms = [], [], [], []
                lang, shared = row["lang"], 0
                items = [(i["source_no"], i["p"], i["p_none"]) for i in row["path"]]
                while shared < min(len(path), len(items)) and nodes[path[shared]] == items[shared]:
                    shared += 1
                path = path[:shared]
                for item in items[shared:]:
                    above.append(path[-1] if path else -1)
                    path.append(len(nodes))
                    nodes.append(item)
                    terms.append(0)
                terms[path[-1]] += row["terms"]
        if nodes:
            yield settle(lang, nodes, above, terms)

    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(parts, "lang", "path").sortWithinPartitions("lang", "path").mapInArrow(
        grow, "lang string, a long, b long, value long")


def source_divergences(docs: DataFrame, least_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """Compare the sources of each lang by the terms in at least ``least_documents`` of its documents.

    ``docs`` has ``text``, ``lang`` and ``source``; null counts as empty in each. Terms are runs of letters
    in lower case (A-Z only) and characters beyond ASCII. With V such terms, N their occurrences in a
    source, a term with n of them there has the share ``p = 1 + floor(10^9 (n + 2) / (N + 2V))``, and p and q
    differ by ``floor((p - q)^2 / (p + q))``. Returns ``lang``, ``source``, ``part``, ``item``, ``value``,
    ``rank``: for part ``pair`` every other source of the lang with the sum over all terms, for part
    ``term`` the ``top_terms`` that the source uses most beyond the whole lang's share. Ranks go by value
    from high to low, then by item. All arithmetic is in whole numbers. Rows that repeat count each time;
    a lang without terms gives distances of 0.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    rows = materialize(
        term_counts(docs).groupBy("lang", "term").agg(
            F.collect_list(F.struct("source", "n")).alias("sources"), F.sum("n").alias("lang_n"),
            F.sum("docs").alias("docs")).where(F.col("docs") >= least_documents), "term-rows")
    found = rows.select("lang", "term", "lang_n", F.inline("sources"))
    by_lang = rows.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = docs.groupBy("lang", "source").agg(F.count("*").alias("rows")).join(
        found.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(
        by_lang, "lang", "left").na.fill(0, ["total", "terms", "lang_total"])
    # Sources with many terms first, which lets more rows start alike.
    number = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("total"), "source")).cast("long")
    groups = materialize(groups.withColumns({"source_no": number, "p_none": share("0", "total", "terms")}), "sources")
    found = found.join(groups, ["lang", "source"]).withColumns(
        {"p": share("n", "total", "terms"), "q": share("lang_n", "lang_total", "terms")})

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top = found.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                      divergence("p", "q").alias("value"))
    top = top.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms)
    pairs = source_distances(found, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    return pairs.withColumn("rank", F.row_number().over(best)).unionByName(top)


def source_distances(found: DataFrame, groups: DataFrame) -> DataFrame:
    """The distance ``value`` of each source to each other one (``item``) of its lang."""
    # A source's terms count by share; each share meets every other source as if that one lacked the term.
    one = found.groupBy("lang", "source_no", "p_none", "p").agg(F.count("*").alias("times")).unionByName(
        groups.select("lang", "source_no", "p_none", F.lit(None).cast("long").alias("p"), F.col("terms").alias("times")))
    one = one.select("lang", F.col("source_no").alias("a"), "p", F.col("p_none").alias("a_none"), "times",
                     F.pmod(F.xxhash64("source_no", "p"), F.lit(PARTS)).alias("dealt"))
    others = groups.select("lang", F.col("source_no").alias("b"), F.col("p_none").alias("b_none"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))).alias("dealt"))
    neither = divergence("a_none", "b_none")
    single = one.join(others, ["lang", "dealt"]).where("a <> b").select("lang", "a", "b", F.when(
        # The row of all terms holds for both directions, so it comes from the smaller number only.
        F.col("p").isNull(), F.when(F.col("a") < F.col("b"), F.coalesce(F.col("times") * neither, F.lit(0))).otherwise(0)
    ).otherwise(F.col("times") * (divergence("p", "b_none") - neither)).alias("value"))
    paths = found.groupBy("lang", "term").agg(F.array_sort(F.collect_list(
        F.struct("source_no", "p", "p_none"))).alias("path")).groupBy("lang", "path").agg(F.count("*").alias("terms"))
    distances = single.unionByName(shared_term_corrections(paths)).groupBy(
        "lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("value").alias("value"))
    both = distances.select("lang", "value", F.explode(F.array(
        F.struct(F.col("a").alias("x"), F.col("b").alias("y")), F.struct(F.col("b").alias("x"), F.col("a").alias("y")))).alias("_"))
    names = groups.select("lang", "source", "source_no")
    return both.select("lang", "value", "_.*").join(
        names.withColumnRenamed("source_no", "x"), ["lang", "x"]).join(
        names.withColumnsRenamed({"source_no": "y", "source": "item"}), ["lang", "y"]).drop("x", "y")
