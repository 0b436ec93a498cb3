"""Column roles (features, label and id) of a labelled table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

INTERCEPT = "(Intercept)"

# Columns added by operators. These names cannot be used for features.
RESERVED_NAMES = frozenset(
    "weight weight_down weight_up copies part draw_id repeat_no neighbour_id gap is_synthetic "
    "row_number group_rows model logit odds prob label status action verdict".split()
)


@dataclass(frozen=True)
class Layout:
    """Names of the numeric features, the 0/1 label (1 is the minority class) and the unique row id.

    Features are listed explicitly so that ids and weights can never leak into a model. The id is
    an integer used to break ties between equal scores and as the key for all random sampling.

    A feature is *aliased* if it is constant or a linear combination of earlier features, in which
    case the fit has no unique optimum. With ``drop_aliased``, aliased features are reported and
    the remaining coefficients are estimated.
    """

    features: tuple[str, ...]
    label: str = "class"
    id: str = "id"
    drop_aliased: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "features", tuple(self.features))
        if not self.features:
            raise ValueError("a layout needs at least one feature")
        if len({name.lower() for name in self.columns}) < len(self.columns):
            raise ValueError(f"a column may play only one role: {self.columns}")
        if any("." in name or "`" in name for name in self.columns):
            raise ValueError(
                f"column names may hold no dots or backticks: {self.columns}"
            )
        if reserved := [
            x for x in self.features if x.lower() in RESERVED_NAMES or x.startswith("_")
        ]:
            raise ValueError(
                f"rename the features {reserved}; operators add columns with such names"
            )

    @classmethod
    def by_position(
        cls, columns: Sequence[str], label: str = "class", id: str = "id"
    ) -> Layout:
        """Use the columns before the label, except the id, as features. Names are lower-cased."""
        names, label, id = [name.lower() for name in columns], label.lower(), id.lower()
        if label not in names:
            raise ValueError(f"there is no label column {label!r} among {names}")
        return cls(
            tuple(name for name in names[: names.index(label)] if name != id), label, id
        )

    @property
    def data_columns(self) -> tuple[str, ...]:
        """The input file columns: the features followed by the label."""
        return (*self.features, self.label)

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.id, *self.data_columns)


# Card payments: seconds since the start of the dataset, 28 anonymised features and the amount.
PAYMENTS = Layout(
    ("time", *(f"v{i}" for i in range(1, 29)), "amount"), "class", "txn_id"
)
