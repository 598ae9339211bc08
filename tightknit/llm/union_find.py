"""Union-find on DataFrames, in built-in functions only.

A pass hooks every root onto its smallest linked root, compresses the paths by pointer jumping, and
renames the links. The number of roots that still have links at least halves in every two passes,
and a jump halves every path, so long chains cost a logarithmic number of each.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tightknit.functions.columns import edge_key
from tightknit.llm.staging import StagedTable


class UnionFind:
    """Classes of ids of any ordered type. The root of a class is its smallest id."""

    def __init__(self):
        # ``node, root`` for every id that is not its own root.
        self._forest: StagedTable | None = None

    def union(self, links: DataFrame) -> "UnionFind":
        """Merge the classes of the ends ``a, b`` of each link. Links with a null end do nothing."""
        crossing = StagedTable(_cross_component_links(links))
        if self._forest:
            crossing = _relabel_links(crossing, self._forest)
        while crossing.count:
            hooks = crossing.compact.groupBy(col("b").alias("node")).agg(
                F.min("a").alias("root")
            )
            merged = _compress_paths(StagedTable(hooks))
            crossing = _relabel_links(crossing, merged)
            self._adopt(merged)
        crossing.release()
        return self

    def find(self, rows: DataFrame, node: str, root: str) -> DataFrame:
        """Add the column ``root`` for the ids in ``node``. It can be read until the next union."""
        if not self._forest:
            return rows.withColumn(root, col(node))
        return _lookup_parents(rows, self._forest, node, root)

    def _adopt(self, merged: StagedTable) -> None:
        earlier, self._forest = self._forest, merged
        if earlier:
            moved = _lookup_parents(earlier.compact, merged, "root", "root")
            self._forest = StagedTable(moved.unionByName(merged.compact))
            earlier.release()
            merged.release()


def _lookup_parents(
    rows: DataFrame, forest: StagedTable, node: str, root: str
) -> DataFrame:
    joined = forest.lookup(rows, node, "left", root="_parent", node=node)
    return joined.withColumn(root, coalesce("_parent", node)).drop("_parent")


def _compress_paths(forest: StagedTable) -> StagedTable:
    """Point each node at its parent's parent until all parents are roots."""
    while not forest.lookup(
        forest.compact, "root", "semi", root="_parent", node="root"
    ).isEmpty():
        longer = forest
        forest = StagedTable(_lookup_parents(forest.compact, forest, "root", "root"))
        longer.release()
    return forest


def _relabel_links(links: StagedTable, forest: StagedTable) -> StagedTable:
    """The links between the roots of their ends, without those inside a class."""
    ends = _lookup_parents(
        _lookup_parents(links.compact, forest, "a", "a"), forest, "b", "b"
    )
    renamed = StagedTable(_cross_component_links(ends).distinct())
    links.release()
    return renamed


def _cross_component_links(links: DataFrame) -> DataFrame:
    return links.filter(col("a") != col("b")).select(*edge_key("a", "b"))
