"""Load data with row-level lineage so that individual deliveries can be retracted."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from cytolake.operators.cleaning import get_loadable_rows
from cytolake.operators.joins import join_lookup
from cytolake.operators.normalize import extract_entity_rows
from cytolake.operators.tuning import broadcast_if_small
from cytolake.schema import ENTITIES, LONG, STRING, Entity, build_schema
from cytolake.session import run_concurrently
from cytolake.sources.scratch import stage, staging
from cytolake.sources.store import Store
from cytolake.sources.versions import VersionedTable

ROW_KEY = ["table_name", "row_id"]
_LINEAGE_SCHEMA = build_schema(table_name=STRING, row_id=LONG, src_row=LONG, entry=LONG)
_DELIVERY_SCHEMA = build_schema(delivery_id=LONG)


class LineageLedger:
    """Tracks the source row of each loaded row and the retracted deliveries, in two tables alongside the store.

    Both tables are append-only. A row's latest lineage entry takes precedence, and a null ``src_row`` is a tombstone.
    Rows written to the store by any other means have no lineage, so retractions never affect them.
    """

    def __init__(self, store: Store):
        self.spark, self.store = store.spark, store
        self._origins = VersionedTable(store.spark, f"{store.root}/ledger/origins")
        self._retracted = VersionedTable(store.spark, f"{store.root}/ledger/retracted")

    def load(self, flat_df: DataFrame, quarantine_path: str) -> None:
        """Load rows from non-retracted deliveries. Lineage is written first, so a failure leaves no row untracked."""
        load(
            self._lines(flat_df, "left_anti"),
            self.store,
            quarantine_path,
            before_append=lambda new_rows: self._note(_collect_row_lineage(new_rows)),
        )

    def retract(
        self,
        archive_df: DataFrame,
        deliveries_df: DataFrame,
        on_commit: Callable[[Entity], None] = lambda entity: None,
    ) -> DataFrame:
        """Rewrite the store as if the deliveries in ``deliveries_df`` (keyed by ``delivery_id``) had never been loaded.

        ``archive_df`` must contain every source row that was loaded. Each row from a retracted delivery is replaced
        from the first remaining source row with the same id, or deleted if there is none. The result lists each
        affected row with its old and new source row.

        Child tables are rewritten before their parents, and lineage is updated last. A failure therefore creates no
        orphan rows, a retry finds and completes the same work, and any further run is a no-op.
        """
        with staging(self.spark) as stage_fn:
            requested_ids_df = (
                deliveries_df.select("delivery_id").dropna().to(_DELIVERY_SCHEMA)
            )
            new_retractions_df = stage_fn(
                requested_ids_df.subtract(self._retracted.read_all(_DELIVERY_SCHEMA))
            )
            if not new_retractions_df.isEmpty():
                self._retracted.publish(new_retractions_df)
            lineage_by_row = self._origins.read_all(_LINEAGE_SCHEMA).groupBy(ROW_KEY)
            latest_lineage_df = lineage_by_row.agg(
                F.max_by("src_row", "entry").alias("old_src_row")
            )
            retracted_rows_df = self._lines(archive_df, "left_semi").selectExpr(
                "delivery_id", "src_row as old_src_row"
            )
            affected_df = stage_fn(
                latest_lineage_df.join(retracted_rows_df, "old_src_row")
            )
            remaining_df = get_loadable_rows(self._lines(archive_df, "left_anti"))

            def find_replacements(entity: Entity) -> DataFrame:
                candidates_df = join_lookup(
                    remaining_df,
                    _select_entity_ids(affected_df, entity),
                    [entity.key],
                    "left_semi",
                    spread_by="src_row",
                )
                return stage_fn(extract_entity_rows(candidates_df, entity))

            replacements = run_concurrently(
                self.spark,
                {entity: partial(find_replacements, entity) for entity in ENTITIES},
            )
            changes_df = stage(
                affected_df.join(_collect_row_lineage(replacements), ROW_KEY, "left")
            )
            # Rewrite the samples even if only parent tables changed, which forces incremental jobs to do a full refresh.
            entities_to_rewrite = () if affected_df.isEmpty() else ENTITIES[::-1]
            for entity in entities_to_rewrite:
                unaffected_df = self.store.read(entity).join(
                    broadcast_if_small(_select_entity_ids(affected_df, entity)),
                    entity.key,
                    "left_anti",
                )
                self.store.replace(
                    entity,
                    unaffected_df.unionByName(replacements[entity].drop("src_row")),
                )
                on_commit(entity)
            if entities_to_rewrite:
                self._note(changes_df)
        action_expr = "if(src_row is null, 'removed', 'replaced') as action"
        return changes_df.selectExpr(
            *ROW_KEY,
            "delivery_id",
            "old_src_row",
            action_expr,
            "src_row as new_src_row",
        )

    def _lines(self, flat_df: DataFrame, join_type: str) -> DataFrame:
        """Return the source rows of retracted (``left_semi``) or non-retracted (``left_anti``) deliveries."""
        retracted_ids_df = self._retracted.read_all(_DELIVERY_SCHEMA)
        return join_lookup(
            flat_df, retracted_ids_df, ["delivery_id"], join_type, spread_by="src_row"
        ).select(flat_df.columns)

    def _note(self, lineage_df: DataFrame) -> None:
        version = self._origins.next_version()
        self._origins.publish(
            lineage_df.withColumn("entry", F.lit(version)).to(_LINEAGE_SCHEMA), version
        )


def _select_entity_ids(df: DataFrame, entity: Entity) -> DataFrame:
    return df.filter(F.col("table_name") == entity.table).select(
        F.col("row_id").alias(entity.key)
    )


def _collect_row_lineage(tables: Mapping[Entity, DataFrame]) -> DataFrame:
    lineage_dfs = (
        df.select(
            F.lit(entity.table).alias("table_name"),
            F.col(entity.key).alias("row_id"),
            "src_row",
        )
        for entity, df in tables.items()
    )
    return reduce(DataFrame.union, lineage_dfs)
