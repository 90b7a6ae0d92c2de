"""Column roles for modelling. Roles are inferred from the schema alone, so no Spark job is triggered."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType, StructType

from creditloom.catalog import ID, LABEL_COL
from creditloom.functions.cleaning import quoted


@dataclass(frozen=True)
class ColumnRoles:
    """The ID, label and feature columns of a table. Feature names are in schema order."""

    key: str
    label: str
    features: tuple[str, ...]
    categorical: tuple[str, ...]
    booleans: tuple[str, ...]

    @classmethod
    def of(
        cls,
        schema: StructType,
        key: str = ID,
        label: str = LABEL_COL,
        ignore: Sequence[str] = (),
    ) -> ColumnRoles:
        """Infer column roles from a schema.

        Every column except the ID, the label and those in `ignore` is a feature; string features are categorical.
        Name matching is case-insensitive, as in Spark. The ID and label columns need not be present.
        """
        excluded_names = {name.lower() for name in (key, label, *ignore)}
        feature_fields = [
            field for field in schema if field.name.lower() not in excluded_names
        ]
        for field in feature_fields:
            if not isinstance(field.dataType, (StringType, NumericType, BooleanType)):
                type_name = field.dataType.simpleString()
                raise TypeError(
                    f"column {field.name!r} is {type_name}; a feature must be a string, number or boolean"
                )
        names_by_lowercase = {name.lower(): name for name in schema.names}
        return cls(
            key=names_by_lowercase.get(key.lower(), key),
            label=names_by_lowercase.get(label.lower(), label),
            features=tuple(field.name for field in feature_fields),
            categorical=tuple(
                field.name
                for field in feature_fields
                if isinstance(field.dataType, StringType)
            ),
            booleans=tuple(
                field.name
                for field in feature_fields
                if isinstance(field.dataType, BooleanType)
            ),
        )

    @property
    def numeric(self) -> tuple[str, ...]:
        """The features that models treat as numeric, including booleans."""
        return tuple(name for name in self.features if name not in self.categorical)

    @property
    def measures(self) -> tuple[str, ...]:
        """The numeric features, excluding booleans."""
        return tuple(name for name in self.numeric if name not in self.booleans)

    def as_label(self) -> Column:
        """Return the label column aliased to `label`, the name that learners and metrics expect."""
        return F.col(quoted(self.label)).alias("label")

    def role(self, name: str) -> str:
        """Return a column's role: 'id', 'label', 'categorical', 'numeric' or 'ignored'."""
        if name in self.features:
            return "categorical" if name in self.categorical else "numeric"
        return {self.key: "id", self.label: "label"}.get(name, "ignored")
