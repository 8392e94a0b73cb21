"""Stock rows from the pages of any supplier site, by a page profile given as data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcraft.functions import html as H
from feedcraft.operators.pages import good_fetch, newest_per_url, stock_quantity


@dataclass(frozen=True)
class Element:
    """Elements of a tag; with an attribute, only those that have it; with a value too, only those with that value.

    A ``class`` value matches any one of an element's classes.
    """

    tag: str
    attribute: str | None = None
    value: str | None = None

    def conditions(self) -> tuple[str, ...]:
        if self.attribute is None:
            return ()
        if self.value is None:
            return (H.attr_present(self.attribute),)
        return (H.has_class(self.value) if self.attribute.lower() == "class" else H.attr_is(self.attribute, self.value),)


@dataclass(frozen=True)
class PageProfile:
    """Where a site's product pages keep the SKU, the name and the stock text.

    Of each list, the first entry that a page has an element for decides, by its first element.
    """

    sku: tuple[Element, ...]
    name: tuple[Element, ...] = (Element("h1"),)
    stock: tuple[Element, ...] = ()

    @classmethod
    def from_dict(cls, fields: dict[str, list[dict[str, str]]]) -> PageProfile:
        """A profile from plain data, such as parsed JSON: field to a list of ``tag``, ``attribute``, ``value``."""
        return cls(**{field: tuple(Element(**e) for e in elements) for field, elements in fields.items()})


def element_text(page: Column, elements: tuple[Element, ...]) -> Column:
    """Text of the element that decides; NULL when the page has none of them."""
    return F.coalesce(F.lit(None).cast("string"), *(H.first_text(page, e.tag, *e.conditions()) for e in elements))


def read_pages(fetches: DataFrame, profile: PageProfile) -> DataFrame:
    """``url``, ``sku``, ``name`` and ``quantity`` of each URL's newest good fetch; pages without a SKU keep a NULL one.

    ``fetches`` has ``url``, ``status``, ``body`` and ``fetched_at``. A missing name is ``N/A``, missing stock is 0.
    """
    page = H.without_scripts(F.col("body"))
    read = fetches.where(good_fetch(F.col("status"), F.col("body"))).select(
        "url", "fetched_at",
        F.nullif(element_text(page, profile.sku), F.lit("")).alias("sku"),
        F.coalesce(element_text(page, profile.name), F.lit("N/A")).alias("name"),
        stock_quantity(element_text(page, profile.stock)).cast("bigint").alias("quantity"),
    )
    return newest_per_url(read).select("url", "sku", "name", "quantity")


def stock_rows(read: DataFrame) -> DataFrame:
    """The pages that have a SKU."""
    return read.where("sku is not null")


def page_counts(read: DataFrame) -> DataFrame:
    """How many pages were read, and how many of them have no SKU; one row."""
    return read.agg(F.count(F.lit(1)).alias("pages"), F.count_if(F.col("sku").isNull()).alias("without_sku"))
