"""A materialized join of two replicas that nests an array of child rows in each parent row."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, collect_list, lit, sort_array, struct

from tidemark.lake.replica import Replica
from tidemark.operators.keyed import join_on_keys, filter_by_key_ranges, semi_join
from tidemark.operators.shape import as_batch, get_latest_images
from tidemark.storage import materialize, scratch_folder

_INCOMING = "_incoming"


@dataclass(frozen=True)
class NestedReplica:
    """Maintains an array `column` in `parents` holding each child's `fields`, in ascending order.

    The parent key is a prefix of the child key. Children are also stored in their own table, so a
    late-arriving parent can still be joined to them.
    """

    parents: Replica
    children: Replica
    column: str
    fields: Sequence[str]

    def load(self, parents: DataFrame, children: DataFrame) -> None:
        """Run a full load of both tables from prepared batches."""
        self.children.load(children)
        self.parents.load(self._with_children(parents, self.children.read()))

    def refresh(self, parent_changes: DataFrame, child_changes: DataFrame) -> None:
        """Apply a prepared batch to each table, writing only the parents affected by either batch.

        The refresh is idempotent, so an interrupted run can be retried with the same batches.
        """
        spec = self.parents.spec
        with scratch_folder(self.parents.spark) as scratch:
            batches = [
                materialize(batch, scratch) for batch in (parent_changes, child_changes)
            ]
            affected_keys = DataFrame.unionByName(
                *(batch.select(*spec.keys) for batch in batches)
            )
            self.children.upsert(batches[1])
            existing_df = as_batch(self.parents.lookup(affected_keys).drop(self.column))
            incoming_df = batches[0].withColumn(_INCOMING, lit(True))
            images_df = existing_df.unionByName(incoming_df, allowMissingColumns=True)
            latest_df = get_latest_images(images_df, spec, arrival=[_INCOMING]).drop(
                _INCOMING
            )
            children_df = filter_by_key_ranges(
                self.children.read(), affected_keys, spec.keys
            )
            self.parents.upsert(
                self._with_children(
                    latest_df, semi_join(children_df, affected_keys, spec.keys)
                )
            )

    def _with_children(self, parents: DataFrame, children: DataFrame) -> DataFrame:
        keys = self.parents.spec.keys
        child_array = sort_array(collect_list(struct(*self.fields))).alias(self.column)
        joined_df = join_on_keys(
            parents, children.groupBy(*keys).agg(child_array), keys, "left"
        )
        return joined_df.withColumn(self.column, coalesce(self.column, array()))
