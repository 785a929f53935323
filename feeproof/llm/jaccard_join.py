"""Links documents whose sets of word shingles are similar, by a grouped prefix join.

The method is GroupJoin from Bouros et al., "Spatio-Textual Similarity Joins" (2012), with the positional filter of
Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). Shingles are ordered from rare to
common, and two similar sets must share one of their first few, their prefixes. Documents with the same prefix and
size collapse into a group. Pairs of groups are filtered, and only the survivors are expanded and verified.

No link is missed, and none is accepted unverified; shingles are compared by a 64-bit hash. A document's set holds its
distinct runs of so many words, with A-Z in lower case. A shorter text is a single shingle. A text without words, or a
null one, is the empty set and links with nothing. Each row is a document, even if its id is null or repeated. Other
columns play no part, and no rows give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    isnull,
    struct,
    to_json,
    xxhash64,
)

from feeproof.llm import arrays
from feeproof.llm.documents import (
    null_as_empty,
    restore_passthrough_columns,
    alias_passthrough_columns,
    with_row_key,
)
from feeproof.llm.shared_keys import KeyProfile, Occurrences
from feeproof.llm.words import Words, hash_strings
from feeproof.operators.components import connected_components
from feeproof.operators.joins import lookup, salted_join
from feeproof.operators.ordering import first_per_key
from feeproof.sources.scratch import Workspace, short_lived_shuffles, spool

SHINGLE_WORDS = 5
THRESHOLD = Fraction(3, 4)
# Another search for likely partners shuffles each posting several times, which costs as much as so many comparisons.
COMPARISONS_PER_POSTING = 20


def cluster_near_duplicates(
    docs: DataFrame, threshold: Fraction = THRESHOLD, words: int = SHINGLE_WORDS
) -> DataFrame:
    """For each row: `doc_id`, `n_shingles`, and `component_id`, the lowest id that links lead to, its own included."""
    classes = _compute_clusters(
        with_row_key(docs.select("doc_id", "text")), threshold, words
    )
    return classes.select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame, threshold: Fraction = THRESHOLD, words: int = SHINGLE_WORDS
) -> DataFrame:
    """One whole row of each class: that with the lowest id, null last. Of rows equal in id and text, one stays."""
    rows = with_row_key(alias_passthrough_columns(docs, "doc_id", "text"))
    kept = rows.join(
        _compute_clusters(rows, threshold, words).filter("row != first_row"),
        "row",
        "left_anti",
    )
    return restore_passthrough_columns(
        first_per_key(
            kept, ["row"], [F.hash(to_json(struct(*rows.drop("text").columns)))]
        ),
        docs,
    )


def find_similar_pairs(
    docs: DataFrame, threshold: Fraction = THRESHOLD, words: int = SHINGLE_WORDS
) -> tuple[DataFrame, DataFrame]:
    """The whole join: all linked pairs of distinct sets (`a`, `b`, `similarity`), and each `doc_id`'s `set_id`.

    Documents with the same non-empty set share a `set_id`. Unlike classes, pairs can grow with the square of the input.
    """
    rows = with_row_key(docs.select("doc_id", "text"))
    with short_lived_shuffles(docs.sparkSession), Workspace("jaccard") as work:
        join = _GroupJoin(rows, Fraction(threshold), words, work)
        membership = _salted_join(join.sizes, join.copies, "row", "left").select(
            "doc_id", coalesce("original", "row")
        )
        return spool(join.all_links(), "pairs"), spool(
            membership.toDF("doc_id", "set_id"), "sets"
        )


def _compute_clusters(rows: DataFrame, threshold: Fraction, words: int) -> DataFrame:
    with short_lived_shuffles(rows.sparkSession), Workspace("jaccard") as work:
        join = _GroupJoin(rows, Fraction(threshold), words, work)
        nodes = _salted_join(join.sizes, join.copies, "row", "left").withColumn(
            "node", coalesce("original", "row")
        )
        rooted = _salted_join(nodes, join.components(), "node", "left")
        labelled = work.spool(
            rooted.selectExpr(
                "row", "doc_id", "size AS n_shingles", "coalesce(root, node) AS root"
            )
        )
        first = F.min(struct(isnull("doc_id"), "doc_id", "row"))
        heads = labelled.groupBy("root").agg(
            first.doc_id.alias("component_id"), first.row.alias("first_row")
        )
        return spool(salted_join(labelled, heads, ["root"], spread_by="row"), "classes")


def _salted_join(
    facts: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Look `key` up in a stored table. The rows of a hot key are spread by their first column."""
    return lookup(facts, table, [key], how, spread_by=facts.columns[0])


class _GroupJoin:
    """The groups of the distinct sets of `rows`, and the postings of their prefixes.

    A posting's `reach` is the largest set with which it could still link if its token were the first that they share.
    Two postings match if each one's size is within the other's reach. A *cell* is those members of a group that are
    known to be connected; an *entry* is a posting of a cell.
    """

    def __init__(
        self, rows: DataFrame, threshold: Fraction, words: int, work: Workspace
    ) -> None:
        if not 0 < threshold <= 1 or words < 1:
            raise ValueError(
                "threshold must lie in (0, 1], and a shingle needs at least one word"
            )
        self._work = work
        self._threshold = threshold.limit_denominator(10**6)
        part, whole = self._threshold.as_integer_ratio()

        census = KeyProfile(
            rows.withColumn("text", null_as_empty()),
            partial(_extract_shingles, words),
            work,
        )
        self.sizes = census.sizes
        # Shingles that only one document has come first in its order. They match nothing, so they are just counted.
        self._sets = work.spool(
            census.shared(
                _shingles_to_tokens,
                partial(_build_token_lists, part, whole),
                "row long, size long, tokens array<long>",
            )
            .withColumn("shared", F.size("tokens"))
            .withColumn(
                "prefix",
                expr(
                    f"slice(tokens, 1, int(shared - (size * {part} - 1) DIV {whole}))"
                ),
            )
            .withColumn(
                "digest",
                expr(
                    "IF(shared = size, xxhash64(tokens) || '/' || xxhash64(size, tokens), NULL)"
                ),
            )
        )

        whole_sets = self._sets.filter("digest IS NOT NULL").select("row", "digest")
        originals = work.spool(
            whole_sets.groupBy("digest").agg(F.min("row").alias("original"))
        )
        copies = _salted_join(whole_sets, originals, "digest").filter("row != original")
        #: Each `row` whose set is that of an earlier one, its `original`.
        self.copies = work.spool(copies.select("row", "original"))

        distinct = _salted_join(self._sets, self.copies, "row", "left_anti")
        grouped = distinct.withColumn("group", xxhash64("size", "shared", "prefix"))
        self._members = work.spool(grouped.select("row", "group"))
        self._postings = work.spool(
            grouped.groupBy("group", "size", "shared", "prefix")
            .agg(F.min("row").alias("leader"), count("*").alias("n"))
            .selectExpr(
                "group",
                "leader",
                "n",
                "size",
                "shared",
                "posexplode(prefix) AS (place, token)",
            )
            .withColumn(
                "reach",
                expr(f"bigint(shared - place) * {part + whole} DIV {part} - size"),
            )
            .drop("shared", "place")
        )

    def all_links(self) -> DataFrame:
        """Every linked pair of distinct sets."""
        entries = self._postings.selectExpr("*", "group AS cell", "group AS component")
        meetings = self._meetings(entries, "true")
        return self._verified(
            self._expanded(
                meetings, entries, self._members.selectExpr("row", "group AS cell")
            )
        )

    def components(self) -> DataFrame:
        """Each linked `node` with the `root` of its component.

        Sets that are already connected need not be compared. So each is first tried against one likely partner, which
        ties a large family of near copies together in linear work. That is repeated while it pays. Then all candidate
        pairs that still lie in different components are verified.
        """
        entries = self._postings.selectExpr(
            "*", "group AS cell", "bigint(NULL) AS component"
        )
        cells = self._members.selectExpr("row", "group AS cell")
        roots = cells.toDF("node", "root").limit(0)
        while True:
            links = self._work.spool(
                self._verified(self._hub_pairs(entries, cells)).select("a", "b")
            )
            roots = connected_components(roots.union(links))
            self._work.release(entries, cells)
            cells, entries = self._cells(roots)
            meetings = self._meetings(entries, "component != other")
            pairs = meetings.agg(F.sum("pairs")).first()[0]
            if not pairs:
                return roots
            if (
                pairs <= COMPARISONS_PER_POSTING * self._postings.count()
                or links.isEmpty()
            ):
                rest = self._verified(self._expanded(meetings, entries, cells))
                return connected_components(roots.union(rest.select("a", "b")))

    def _hub_pairs(self, entries: DataFrame, cells: DataFrame) -> DataFrame:
        """Pair each member of a cell with the matching set, in another component, that has most overlap to spare."""
        hub = "max(struct((reach - size) / size AS spare, leader, component, size, reach)) AS hub"
        hubs = entries.filter("size <= reach").groupBy("token").agg(expr(hub))
        matches = "size <= hub.reach AND hub.size <= reach AND (component = hub.component) IS NOT TRUE"
        best = (
            salted_join(entries, hubs, ["token"], "inner", matches, "cell")
            .groupBy("cell")
            .agg(F.max("hub").leader)
        )
        pairs = _salted_join(cells, self._work.spool(best.toDF("cell", "b")), "cell")
        return pairs.filter("row != b").selectExpr("row AS a", "b")

    def _cells(self, roots: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the groups by component. Returns the cell of each row, and the entries."""
        cells = self._work.spool(
            _salted_join(self._members, roots.toDF("row", "root"), "row", "left")
            .withColumn("component", coalesce("root", "row"))
            .withColumn("cell", xxhash64("group", "component"))
        )
        heads = cells.groupBy("group", "component", "cell").agg(
            F.min("row").alias("leader"), count("*").alias("n")
        )
        postings = self._postings.select("token", "group", "size", "reach")
        return cells, self._work.spool(
            _salted_join(postings, self._work.spool(heads), "group")
        )

    def _meetings(self, entries: DataFrame, wanted: str) -> DataFrame:
        """The tokens at which an entry of one `component` may match a no smaller one of an `other`.

        Components stand in for their entries here, so that the pairs within one are never even looked at.
        """
        own_reach = "FILTER (WHERE size <= reach)"
        spans = self._work.spool(
            entries.groupBy("token", "component").agg(
                *map(
                    expr,
                    (
                        "min(size) AS other_size",
                        "max(reach) AS other_reach",
                        "sum(n) AS others",
                    ),
                ),
                *map(
                    expr,
                    (
                        f"min(size) {own_reach} AS size",
                        f"max(reach) {own_reach} AS reach",
                    ),
                ),
            )
        )
        smaller = spans.filter("size IS NOT NULL").selectExpr(
            "token", "component", "size", "reach", "others AS n"
        )
        larger = spans.selectExpr(
            "token", "component AS other", "other_size", "other_reach", "others"
        )
        matches = f"{wanted} AND other_size <= reach AND size <= other_reach"
        met = salted_join(larger, smaller, ["token"], "inner", matches, "other")
        meetings = self._work.spool(
            met.selectExpr(
                "* EXCEPT (size, reach, n, others)", "double(n) * others AS pairs"
            )
        )
        self._work.release(spans)
        return meetings

    def _expanded(
        self, meetings: DataFrame, entries: DataFrame, cells: DataFrame
    ) -> DataFrame:
        """Filter the pairs of cells that meet, and expand the survivors into pairs of rows."""
        may_match = "size <= reach AND size <= other_reach AND other_size <= reach"
        offers = self._work.spool(
            lookup(
                entries, meetings, ["token", "component"], "inner", may_match, "cell"
            ).selectExpr(
                "token",
                "other AS component",
                "cell AS small_cell",
                "size AS small_size",
                "reach AS small_reach",
            )
        )
        matches = "size BETWEEN small_size AND small_reach AND small_size <= reach"
        matched = lookup(
            entries, offers, ["token", "component"], "inner", matches, "cell"
        )
        pairs = matched.selectExpr(
            "least(cell, small_cell) AS cell", "greatest(cell, small_cell) AS other"
        )
        halves = _salted_join(
            cells, self._work.spool(pairs.distinct()), "cell"
        ).selectExpr("row", "cell = other", "other")
        whole = _salted_join(
            cells, self._work.spool(halves.toDF("b", "within_cell", "cell")), "cell"
        )
        return whole.filter("row < b OR NOT within_cell").selectExpr(
            "least(row, b) AS a", "greatest(row, b) AS b"
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Those pairs of rows (`a`, `b`) that link, with their `similarity`."""
        pairs = joined = self._work.spool(candidates)
        for side, other in (("b", "a"), ("a", "b")):
            sets = self._sets.selectExpr(
                f"row AS {side}", f"size AS size_{side}", f"tokens AS tokens_{side}"
            )
            joined = salted_join(
                joined, sets, [side], "inner", spread_by=other, keys_from=pairs
            )
        part, whole = self._threshold.as_integer_ratio()
        # As the output of a generator, the overlap is computed once and not again for each mention in the filter.
        return (
            joined.selectExpr(
                "*",
                "explode(array(bigint(size(array_intersect(tokens_a, tokens_b))))) AS overlap",
            )
            .filter(f"overlap * {part + whole} >= (size_a + size_b) * {part}")
            .selectExpr("a", "b", "overlap / (size_a + size_b - overlap) AS similarity")
        )


def _extract_shingles(width: int, texts: pa.Array) -> list[np.ndarray]:
    """For each distinct shingle of each text: its hash, the text, and the size of the text's set."""
    words = Words(pc.ascii_lower(texts))
    counts = np.where(words.lengths > 0, np.maximum(words.lengths - width + 1, 1), 0)
    # Zeros between the texts fill up those that are shorter than a shingle.
    starts = arrays.lengths_to_offsets(counts + width - 1)
    spaced = np.zeros(starts[-1], np.int64)
    spaced[arrays.concat_ranges(starts[:-1], words.lengths)] = hash_strings(
        words.vocabulary
    )[words.codes]
    key = arrays.reduce_windows(spaced, width, arrays.chain_hash)[
        arrays.concat_ranges(starts[:-1], counts)
    ]
    owner = arrays.parent_indices(counts)
    distinct = arrays.first_occurrence_indices(
        arrays.factorize(key ^ arrays.mix64(owner))[0]
    )
    owner = owner[distinct]
    return [key[distinct], owner, np.bincount(owner)[owner]]


def _shingles_to_tokens(shingles: Occurrences) -> list[np.ndarray]:
    """A token is a shingle's name behind a byte that grows with its frequency, so that tokens sort rare first."""
    commonness = np.minimum(3 * np.log2(shingles.count), 127).astype(np.int64)
    return [commonness << 56 | shingles.name, *shingles.details]


def _build_token_lists(
    part: int, whole: int, row, token, size
) -> Iterator[pa.RecordBatch]:
    """The ordered tokens of each document that shares enough of its set to link with anything."""
    order = np.lexsort([token, row])
    order = order[arrays.run_boundaries(row[order], token[order])[:-1]]
    edges = arrays.run_boundaries(row[order])
    first = order[edges[:-1]]
    sets = {
        "row": row[first],
        "size": size[first],
        "tokens": pa.ListArray.from_arrays(edges, token[order]),
    }
    yield pa.record_batch(sets).filter(np.diff(edges) * whole >= size[first] * part)
