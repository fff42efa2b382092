"""Parent rows referenced by every import: project, configuration, evaluation, tool and datashape."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.functions.times import timestamp_or_now
from tallyhouse.operators.frames import pick
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.runtime.threads import run_concurrently
from tallyhouse.schema.evaluation import NOT_AVAILABLE
from tallyhouse.warehouse import Transaction
from tallyhouse.warehouse.changes import (
    add_absent,
    literal_columns,
    get_or_create_row,
    get_or_create,
)


@dataclass(frozen=True)
class ImportProfile:
    """Names and metadata for the parent rows that an importer's results reference.

    If ``datashape`` is None, any existing datashape is used. Existing rows are reused unchanged unless
    ``refresh`` is set, in which case they are updated with these values and each tool version has its own row.
    """

    project: str
    configuration: str
    description: str
    tool: str
    source: str
    observer: str
    dataset_source: str | None = None
    dataset_version: str = "1.0"
    tool_version: str = "1.0"
    licensing: str = "Open_source"
    project_status: str = "Ready"
    evaluation_status: str = "Done"
    datashape: str | None = None
    refresh: bool = False


class ImportContext:
    """The ids of a profile's parent rows within one transaction, with helpers to create related rows.

    Tables listed in ``without`` are skipped, for importers that populate those tables themselves.
    """

    def __init__(
        self,
        tx: Transaction,
        profile: ImportProfile,
        when: datetime | str | None = None,
        without: Sequence[str] = (),
    ):
        self.tx = tx
        self.profile = profile
        self.when = timestamp_or_now(when)
        self._without = without
        self.project_id, self.config_id, self.tool_id, self.datashape_id = (
            run_concurrently(
                tx.spark,
                lambda: self._ensure(
                    "project", {"name": profile.project}, status=profile.project_status
                ),
                lambda: self._ensure(
                    "configuration",
                    {"name": profile.configuration},
                    description=profile.description,
                ),
                self._ensure_tool,
                self._ensure_datashape,
            )
        )
        evaluation_key = {"project_id": self.project_id, "config_id": self.config_id}
        self.eval_id = self._ensure(
            "evaluation", evaluation_key, status=profile.evaluation_status
        )

    def _ensure(self, table: str, key: dict, **values) -> int | None:
        return (
            None
            if table in self._without
            else get_or_create_row(self.tx, table, key, values, self.profile.refresh)
        )

    def _ensure_tool(self) -> int:
        profile = self.profile
        key = {"name": profile.tool}
        values = {"source": profile.source, "licensing": profile.licensing}
        (key if profile.refresh else values)["version"] = profile.tool_version
        return self._ensure("tool", key, **values)

    def _ensure_datashape(self) -> int:
        if self.profile.datashape is None:
            return get_or_create_row(
                self.tx, "datashape", {}, {"accepted_target_values": "{}"}
            )
        return self._ensure(
            "datashape", {"accepted_target_values": self.profile.datashape}
        )

    def _dataset_values(self) -> dict:
        return {
            "source": self.profile.dataset_source or self.profile.source,
            "version": self.profile.dataset_version,
            "licensing": self.profile.licensing,
            "dataset_type": "Validation",
            "datashape_id": self.datashape_id,
        }

    def element(self, type_spec: str, name: str) -> int:
        """Get or create an element in the project and return its id."""
        key = {"name": name, "type_spec": type_spec, "project_id": self.project_id}
        return self._ensure("element", key, description=self.profile.description)

    def dataset(self, name: str) -> int:
        """Get or create a dataset's ``element`` and ``dataset`` rows and return their shared id."""
        return get_or_create_row(
            self.tx,
            "dataset",
            {"id": self.element("dataset", name)},
            self._dataset_values(),
        )

    def datasets(self, candidates: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Get or create a dataset per distinct ``name``. Returns the first candidate per name with its ``id``."""
        return self._elements(
            "dataset", candidates, order_by, literal_columns(**self._dataset_values())
        )

    def models(
        self, candidates: DataFrame, order_by: Sequence[str], dataset_id: int
    ) -> DataFrame:
        """Get or create models as :meth:`datasets` does, using placeholder metadata as only the name is known."""
        return self._elements(
            "model", candidates, order_by, _build_model_defaults(dataset_id)
        )

    def models_of_any_project(
        self, candidates: DataFrame, order_by: Sequence[str], dataset_name: str
    ) -> tuple[DataFrame, int]:
        """Look up models by ``name`` across all projects, creating missing ones linked to ``dataset_name``.

        Returns a DataFrame of ``name`` and ``measurand_id``, and the dataset id. A new dataset's id is
        allocated after those of the new models.
        """
        values = literal_columns(
            type_spec="model",
            project_id=self.project_id,
            description=self.profile.description,
        )
        elements = get_or_create(
            self.tx,
            "element",
            candidates.withColumns(values),
            ["name", "type_spec"],
            order_by,
        )
        dataset_id = self.dataset(dataset_name)
        add_absent(
            self.tx,
            "model",
            pick(elements.filter("created"), "id", **_build_model_defaults(dataset_id)),
        )
        return pick(elements, "name", measurand_id="id"), dataset_id

    def _elements(
        self, subtype: str, candidates: DataFrame, order_by: Sequence[str], values: dict
    ) -> DataFrame:
        element_rows = candidates.withColumns(
            literal_columns(type_spec=subtype, project_id=self.project_id)
        )
        elements = get_or_create(
            self.tx,
            "element",
            element_rows,
            self.tx.schema["element"].natural_key,
            order_by,
        )
        add_absent(self.tx, subtype, pick(elements, "id", **values))
        return elements

    def observations(self, candidates: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Get or create an observation per distinct ``name``. Returns the first candidate per name with its ``id``."""
        return get_or_create(
            self.tx, "observation", self.observed(candidates), ["name"], order_by
        )

    def observed(self, candidates: DataFrame) -> DataFrame:
        """Add this import's observer and timestamp to observations, and fill missing tool and evaluation ids."""
        id_cols = {
            name: coalesce(
                *{name}.intersection(candidates.columns), lit(default_id).cast("bigint")
            )
            for name, default_id in (
                ("eval_id", self.eval_id),
                ("tool_id", self.tool_id),
            )
        }
        return candidates.withColumns(
            {
                **id_cols,
                "when_observed": self.when,
                "observer": lit(self.profile.observer),
            }
        )


def _build_model_defaults(dataset_id: int) -> dict:
    placeholder_cols = literal_columns(
        data=NOT_AVAILABLE, source=NOT_AVAILABLE, licensing=NOT_AVAILABLE
    )
    return {"pid": col("name"), "dataset_id": lit(dataset_id), **placeholder_cols}


def get_or_create_direct_metrics(
    tx: Transaction, candidates: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Get each metric by ``name``, or create it as a direct metric. Returns ``metric_name`` and ``metric_id``."""
    metrics = get_or_create(
        tx,
        "metric",
        candidates.withColumn("type_spec", lit("direct")),
        ["name"],
        order_by,
    )
    add_absent(tx, "direct", metrics.filter("created").select("id"))
    return broadcast_if_small(pick(metrics, metric_name="name", metric_id="id"))
