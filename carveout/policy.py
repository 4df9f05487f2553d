"""Declarative description of a masking and subsetting run.

A :class:`Policy` names the root entity, the tenant and activity tables, the
cohort slots, the mask assignments, the key rules that cut child tables and
the clean-up steps. Operators read a policy; they never hard-code table or
column names. The clinic preset in :mod:`carveout.plans.clinic` is one policy.

Everything here is plain Python data so that a policy can be built, compared
and hashed without a running Spark session.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Cohort:
    """One age-and-sex slot with the fixed fake identity its winner gets.

    ``born_after`` is an exclusive lower bound; ``born_from`` and ``born_to``
    are inclusive. Unset bounds are open.
    """

    slot: int
    label: str
    sex: str
    last_name: str
    first_name: str
    ssn: str
    address1: str
    phone: str
    born_after: dt.date | None = None
    born_from: dt.date | None = None
    born_to: dt.date | None = None


@dataclass(frozen=True)
class Field:
    """A field of the fake identity inside a mask template."""

    name: str
    upper: bool = False


# Identity fields a template can use, as named in the keep set.
LAST = Field("last_name")
FIRST = Field("first_name")
SSN = Field("ssn")
ADDRESS = Field("address1")
PHONE = Field("phone")
SEX = Field("sex")


@dataclass(frozen=True)
class MaskRule:
    """Overwrite columns of rows whose key matches a representative.

    ``assignments`` maps a column to a template: a tuple of literal strings
    and :class:`Field` references, concatenated in order.
    """

    table: str
    assignments: tuple[tuple[str, tuple[str | Field, ...]], ...]
    key: str = "person_id"


@dataclass(frozen=True)
class TextRule:
    """Replace the owner's identifying values inside a free-text column."""

    table: str
    column: str
    key: str = "person_id"


@dataclass(frozen=True)
class KeyRule:
    """One subsetting pass: child columns that must reference a parent key.

    ``width`` is ``(op, n)`` with op ``">="`` or ``"=="`` applied to the
    declared byte width of the child column, or None for any width.
    ``blocked_by`` names a column whose presence (any width) exempts a table.
    """

    pass_no: int
    name: str
    parent_table: str
    parent_key: str
    child_columns: tuple[str, ...]
    width: tuple[str, int] | None = None
    kinds: tuple[str, ...] = ("U",)
    exempt: tuple[str, ...] = ()
    blocked_by: str | None = None


@dataclass(frozen=True)
class PurgeRule:
    """Delete rows whose ``column`` contains ``needle`` ignoring case."""

    table: str
    column: str
    needle: str


@dataclass(frozen=True)
class SeedRow:
    """A literal row appended to a table after it is emptied.

    Values are literals, or the markers ``"@now"`` and ``"@now+<days>d"``
    resolved against the run's ``as_of`` time.
    """

    table: str
    values: tuple[tuple[str, object], ...]


@dataclass(frozen=True)
class BackupRule:
    """Name rule that recognises leftover table copies."""

    contains: tuple[str, ...]
    suffixes: tuple[str, ...]
    numeric_tail: int
    exempt_prefixes: tuple[str, ...]
    registry_table: str
    registry_column: str


@dataclass(frozen=True)
class Policy:
    """Everything a mask-only or strip run needs to know about a database."""

    root_table: str
    root_key: str
    tenant_table: str
    tenant_key: str
    activity_table: str
    activity_key: str
    birth_date: str
    sex: str
    cohorts: tuple[Cohort, ...]
    masks: tuple[MaskRule, ...]
    pin_column: str
    pin_prefix: str
    flag_column: str
    flag_date_column: str
    flag_value: str
    flag_date_value: str
    key_rules: tuple[KeyRule, ...]
    keep_set_table: str
    emptied_tables: tuple[str, ...] = ()
    purges: tuple[PurgeRule, ...] = ()
    seeds: tuple[SeedRow, ...] = ()
    cleared_columns: tuple[tuple[str, str], ...] = ()
    generated_columns: tuple[str, ...] = ("row_timestamp",)
    backup_rule: BackupRule | None = None
    catalog_table: str = "catalog_columns"
    # First name in the root table, carried into the keep set for pinned records.
    given_name: str = "first_name"
    texts: tuple[TextRule, ...] = ()

    def mask_targets(self) -> tuple[str, ...]:
        return tuple(m.table for m in self.masks)

    def restricted_to(self, tables: set[str]) -> Policy:
        """Same policy with mask rules only for the tables present."""
        present = {t.lower() for t in tables}
        return replace(self, masks=tuple(m for m in self.masks if m.table.lower() in present))


# JSON form of a policy, so a run can be driven by a file.

_NESTED = {
    "cohorts": Cohort,
    "masks": MaskRule,
    "texts": TextRule,
    "key_rules": KeyRule,
    "purges": PurgeRule,
    "seeds": SeedRow,
}


def _plain(value):
    if isinstance(value, Field):
        return {"field": value.name, "upper": value.upper}
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, tuple | list):
        return [_plain(v) for v in value]
    if hasattr(value, "__dataclass_fields__"):
        return {k: _plain(getattr(value, k)) for k in value.__dataclass_fields__}
    return value


def policy_to_dict(policy: Policy) -> dict:
    """A JSON-ready dict; dates as ISO text, mask fields as objects."""
    return _plain(policy)


def _template(parts) -> tuple:
    return tuple(Field(p["field"], p.get("upper", False)) if isinstance(p, dict) else p for p in parts)


def _build(cls, data: dict):
    if cls is Cohort:
        bounds = ("born_after", "born_from", "born_to")
        dates = {k: dt.date.fromisoformat(data[k]) if data.get(k) else None for k in bounds}
        return Cohort(**{**data, **dates})
    if cls is MaskRule:
        assignments = tuple((c, _template(t)) for c, t in data["assignments"])
        return MaskRule(data["table"], assignments, data.get("key", "person_id"))
    if cls is KeyRule:
        width = tuple(data["width"]) if data.get("width") else None
        fields = {**data, "width": width, "child_columns": tuple(data["child_columns"])}
        fields["kinds"] = tuple(data.get("kinds", ("U",)))
        fields["exempt"] = tuple(data.get("exempt", ()))
        return KeyRule(**fields)
    if cls is SeedRow:
        return SeedRow(data["table"], tuple((k, v) for k, v in data["values"]))
    return cls(**data)


def policy_from_dict(data: dict) -> Policy:
    """The policy described by :func:`policy_to_dict` output."""
    fields = dict(data)
    for name, cls in _NESTED.items():
        if name in fields:
            fields[name] = tuple(_build(cls, d) for d in fields[name])
    for name in ("emptied_tables", "generated_columns"):
        if name in fields:
            fields[name] = tuple(fields[name])
    if "cleared_columns" in fields:
        fields["cleared_columns"] = tuple(tuple(p) for p in fields["cleared_columns"])
    if fields.get("backup_rule"):
        b = fields["backup_rule"]
        fields["backup_rule"] = BackupRule(
            tuple(b["contains"]), tuple(b["suffixes"]), b["numeric_tail"], tuple(b["exempt_prefixes"]),
            b["registry_table"], b["registry_column"],
        )
    return Policy(**fields)


def policy_to_json(policy: Policy) -> str:
    """The policy as indented JSON text."""
    return json.dumps(policy_to_dict(policy), indent=2)


def policy_from_json(text: str) -> Policy:
    """The policy in JSON text written by :func:`policy_to_json`."""
    return policy_from_dict(json.loads(text))
