"""Category codes and their labels, and label normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from daypanel.functions.timetext import trimmed

# Order type codes and their labels.
ORDER_TYPE_LABELS = {
    1: "Shipping",
    2: "Testing",
    3: "Packaging",
    4: "Delivering",
    5: "Provisioning",
}

# Product type codes and their labels.
PRODUCT_TYPE_LABELS = {1: "Gateway", 2: "SIM", 3: "Bundle"}

# Inventory status codes and their labels (6 is "connected", reported as active).
PRODUCT_STATUS_LABELS = {
    1: "Stocked",
    2: "Assigned",
    3: "Shipped",
    4: "Installed",
    5: "Suspended",
    6: "Connected",
    7: "Returned",
    8: "Retired",
}


def code_label(code: Column | str, labels: dict[int, str]) -> Column:
    """The listed label of a code, null for a code that is not listed."""
    mapping = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])
    c = F.col(code) if isinstance(code, str) else code
    return F.try_element_at(mapping, c)


def normalized(label: Column | str) -> Column:
    """Label without surrounding white space, lower-cased; accents kept."""
    return F.lower(trimmed(label))
