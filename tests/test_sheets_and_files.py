"""Sheet products: price overrides, image files, descriptions; file listings."""

import os
import tempfile
from decimal import Decimal
from feedcraft.sources.files import list_files


def test_file_listing_reads_names_not_contents(spark):
    root = tempfile.mkdtemp(prefix="shop-")
    os.makedirs(os.path.join(root, "image", "catalog", "x"))
    for name in ("a-1.jpg", "a-2.png", "notes.txt"):
        with open(os.path.join(root, "image", "catalog", "x", name), "wb") as fh:
            fh.write(b"\x00" * 10)
    got = sorted(r["rel"] for r in list_files(spark, root, "*.{jpg,png}").collect())
    assert got == ["image/catalog/x/a-1.jpg", "image/catalog/x/a-2.png"]
