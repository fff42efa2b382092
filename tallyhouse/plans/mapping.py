"""Build a DataFrame from a spec's column mappings: rules become expressions and lookups become joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, zeroifnull

from tallyhouse.functions.casts import safe_cast
from tallyhouse.functions.numbers import finite_or_null, nan_to_null
from tallyhouse.functions.text import apply_transforms, column
from tallyhouse.operators.frames import all_present, any_of, pick
from tallyhouse.operators.joins import HotKeys, join_lookup
from tallyhouse.operators.keys import build_key_index
from tallyhouse.plans.inputs import Source
from tallyhouse.plans.spec import ROW_FIELD, Lookup, Rule
from tallyhouse.schema import Table
from tallyhouse.sources.csv_text import FieldSpec
from tallyhouse.warehouse import Transaction
from tallyhouse.warehouse.changes import get_or_create


class Mapper:
    """Evaluates rules and lookups over one source.

    Mapped rows include ``origin``, a struct of the source's ``order_by`` columns, and ``ambiguous``,
    which is true if any of the row's lookups matched multiple rows.
    """

    def __init__(self, tx: Transaction, source: Source, fields: Sequence[FieldSpec]):
        self._tx = tx
        self._names = {field: f"_field_{index}" for index, field in enumerate(fields)}
        read_result = source.read({name: field for field, name in self._names.items()})
        self._rows = read_result.rows.withColumn(
            "_origin", struct(*map(column, source.order_by))
        )
        self._types = dict(self._rows.dtypes)
        self.unreadable = read_result.unreadable

    def apply(self, columns: Mapping[str, Rule | Lookup]) -> DataFrame:
        """Apply the column mappings. Lookups run in column order and stage any missing rows they create."""
        lookups = {
            name: rule
            for name, rule in columns.items()
            if isinstance(rule, Lookup) and rule.match
        }
        probes = [self._probe_columns(name, lookup) for name, lookup in lookups.items()]
        hot_keys = HotKeys(
            pick(
                self._rows,
                **{name: expr for keys in probes for name, expr in keys.items()},
            ),
            *probes,
        )

        df, values, ambiguity_flags = self._rows, {}, []
        for name, rule in columns.items():
            if isinstance(rule, Rule):
                values[name] = self._evaluate(rule)
                continue
            count_col = f"_matches_{name}"
            value_col = f"_found_{name}"
            df = self._probe(df, name, rule, hot_keys, count_col, value_col)
            values[name] = when(col(count_col) == 1, col(value_col))
            ambiguity_flags.append(zeroifnull(count_col) > 1)
        return pick(df, origin="_origin", ambiguous=any_of(ambiguity_flags), **values)

    def _evaluate(self, rule: Rule, to_type: str | None = None) -> Column:
        value, dtype = self._source_value(rule)
        if dtype in ("float", "double"):
            value = (
                finite_or_null(value)
                if rule.data_type == "double"
                else nan_to_null(value)
            )
        if rule.transform:
            value = apply_transforms(safe_cast(value, dtype, "string"), rule.transform)
            dtype = "string"
        if rule.data_type:
            value = safe_cast(value, dtype, rule.data_type)
            dtype = rule.data_type
        return safe_cast(value, dtype, to_type or dtype)

    def _source_value(self, rule: Rule) -> tuple[Column, str]:
        if rule.field:
            return col(self._names[rule.field]), self._types[self._names[rule.field]]
        if rule.expr:
            value = F.expr(
                ROW_FIELD.sub(
                    lambda match: self._names[FieldSpec((match["name"],))], rule.expr
                )
            )
        else:
            value = lit(rule.const)
        return value, self._rows.select(value).dtypes[0][1]

    def _as_columns_of(
        self, table: Table, rules: Mapping[str, Rule]
    ) -> dict[str, Column]:
        return {
            name: self._evaluate(rule, table.attribute(name).data_type)
            for name, rule in rules.items()
        }

    def _probe_columns(self, target: str, lookup: Lookup) -> dict[str, Column]:
        join_keys = self._as_columns_of(lookup.table, lookup.match)
        return {f"_key_{target}_{name}": value for name, value in join_keys.items()}

    def _probe(
        self,
        df: DataFrame,
        target: str,
        lookup: Lookup,
        hot_keys: HotKeys,
        count_col: str,
        value_col: str,
    ) -> DataFrame:
        join_keys = self._as_columns_of(lookup.table, lookup.match)
        if lookup.create_if_missing:
            self._create_missing(lookup, join_keys)

        index = build_key_index(
            self._tx[lookup.table.name], list(join_keys), lookup.get
        )
        if not join_keys:
            subquery = index.select(struct("matches", "found")).scalar()
            return df.withColumns(
                {count_col: subquery["matches"], value_col: subquery["found"]}
            )
        probes = self._probe_columns(target, lookup)
        index = pick(
            index,
            **dict(zip(probes, join_keys)),
            **{count_col: "matches", value_col: "found"},
        )
        return join_lookup(
            df.withColumns(probes), index, list(probes), "left", keys_like=hot_keys
        ).drop(*probes)

    def _create_missing(self, lookup: Lookup, join_keys: dict[str, Column]) -> None:
        values = {**self._as_columns_of(lookup.table, lookup.defaults), **join_keys}
        candidates = pick(self._rows, "_origin", **values).filter(
            all_present(join_keys)
        )
        get_or_create(
            self._tx, lookup.table.name, candidates, list(join_keys), ["_origin"]
        )
