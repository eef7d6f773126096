"""Category-list expressions.

A warehouse's ``categories`` is free text: a JSON list, comma text, brackets
without quotes, quotes of either kind and stray spaces all occur.  It has two
readings:

* as a **set** for eligibility: delete ``[ ] " '``, split on commas, strip
  Unicode white space, lower-case, drop empty pieces.  Braces, semicolons and
  inner spaces are left as text, so ``{Promo,Toys}`` yields ``{promo`` and
  ``toys}``.
* as one **opaque level** for the model, where order, case and spacing matter.

A product's category is compared lower-cased but neither stripped nor
Unicode-normalised, so ``"Toys "`` matches no list.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from depotflow.functions.text import strip_ws

#: Characters deleted from a category list before it is split.
LIST_PUNCTUATION = "[]\"'"

#: Model level used for a warehouse whose category text is NULL.
NULL_CATEGORIES_LEVEL = "None"


def accepted_list(categories: Column) -> Column:
    """``array<string>`` of the distinct accepted categories; empty for NULL text."""
    pieces = F.split(F.translate(categories, LIST_PUNCTUATION, ""), ",", -1)
    cleaned = F.transform(pieces, lambda p: F.lower(strip_ws(p)))
    kept = F.filter(cleaned, lambda p: p != F.lit(""))
    return F.coalesce(F.array_distinct(kept), F.array().cast("array<string>"))


def category_key(category: Column) -> Column:
    """The product side of the eligibility test: lower-cased, nothing else."""
    return F.lower(category)


def has_category(category: Column) -> Column:
    """False for a NULL or empty product category, which no warehouse accepts."""
    return category.isNotNull() & (category != F.lit(""))


def categories_level(categories: Column) -> Column:
    """The warehouse's list as one model level; NULL becomes ``'None'``."""
    return F.coalesce(categories, F.lit(NULL_CATEGORIES_LEVEL))
