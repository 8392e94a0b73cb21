"""Product descriptions written from the spec values of supplier pages.

A description is a heading, a few sentences and one table of specs in four
groups. Sentences are put together from clauses, one per known spec, so nothing
is said about a spec that the page does not give. All of it is one projection of
built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcraft.functions import html as H

SPEC_GROUPS = {
    "Body": ["Body", "Top", "Finish", "Construction", "Strap Button"],
    "Neck": ["Neck", "Neck Contour", "Scale", "Fingerboard", "Fingerboard Radius", "Frets/Type", "Nut Type", "Nut Width"],
    "Sound": ["Neck PU", "Bridge PU", "Electronics", "Electronics Layout"],
    "Fittings": ["Bridge", "Tuners", "Hardware Color", "Strings", "Case"],
}

# How a pickup works, told by its maker.
PICKUP_CLASSES = {"active": ["emg", "fishman"], "passive": ["dimarzio", "duncan", "single coil", "humbucker"]}


def _spec(label: str) -> Column:
    return F.try_element_at(F.col("specs"), F.lit(label))


def pickup_class(pickups: Column) -> Column:
    """``active``, ``passive``, ``mixed`` when both kinds are named, or ``unknown``."""
    text = F.lower(F.coalesce(pickups, F.lit("")))
    named = {kind: F.exists(F.array(*map(F.lit, words)), lambda w: text.contains(w)) for kind, words in PICKUP_CLASSES.items()}
    return (
        F.when(named["active"] & named["passive"], "mixed").when(named["active"], "active").when(named["passive"], "passive").otherwise("unknown")
    )


def _sentence(opening: str, clauses: dict[str, str]) -> Column:
    """``opening`` followed by a clause for each known spec; NULL when none is known."""
    known = F.array_compact(F.array(*[F.concat(F.lit(before), _spec(label)) for label, before in clauses.items()]))
    return F.when(F.size(known) > 0, F.concat(F.lit(opening), F.array_join(known, ", "), F.lit(".")))


def describe_from_specs(products: DataFrame) -> DataFrame:
    """Add ``pickup_class`` and an escaped HTML ``description`` to each product.

    Products carry ``brand``, ``model``, ``color``, ``image_1`` to ``image_3`` and
    ``specs`` (label to value); any of them may be null.
    """
    pickups = F.concat_ws(" ", _spec("Neck PU"), _spec("Bridge PU"))
    sentences = F.array_compact(F.array(
        _sentence("Made with ", {"Body": "a body of ", "Top": "a top of ", "Neck": "a neck of "}),
        F.when(_spec("Neck PU") == _spec("Bridge PU"), F.concat(F.lit("Both pickups are "), _spec("Neck PU"), F.lit(".")))
        .otherwise(_sentence("Pickups: ", {"Neck PU": "at the neck ", "Bridge PU": "at the bridge "})),
        _sentence("Delivered with ", {"Strings": "strings ", "Case": "case "}),
    ))
    rows = [
        F.when(_spec(label).isNotNull(), F.concat(F.lit(f"<tr><td>{group}</td><td>{label}</td><td>"), H.escape(_spec(label)), F.lit("</td></tr>")))
        for group, labels in SPEC_GROUPS.items() for label in labels
    ]
    table = F.concat_ws("", *rows)
    title = H.escape(F.concat_ws(" ", "brand", "model", F.when(F.col("color") != "", F.concat(F.lit("in "), F.col("color")))))
    images = F.array_compact(F.array(*[F.when(F.col(f"image_{i}") != "", F.concat(F.lit('<img src="'), H.escape(F.col(f"image_{i}")), F.lit('">'))) for i in (1, 2, 3)]))
    description = F.concat(
        F.lit("<article><h2>"), title, F.lit("</h2>"), F.array_join(images, ""),
        F.when(F.size(sentences) > 0, F.concat(F.lit("<p>"), H.escape(F.array_join(sentences, " ")), F.lit("</p>"))).otherwise(""),
        F.when(table != "", F.concat(F.lit("<table>"), table, F.lit("</table>"))).otherwise(""), F.lit("</article>"),
    )
    return products.withColumns({"pickup_class": pickup_class(pickups), "description": description})
