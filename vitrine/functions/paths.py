"""Path expressions for the image corpus: class folders, relative keys, safe parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File extensions an image folder scan accepts, compared case-insensitively.
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "ppm", "bmp", "pgm", "tif", "tiff", "webp")


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_folder(path) -> Column:
    """The text before the first '/', taken verbatim: the class of a stored image."""
    return F.substring_index(_c(path), "/", 1)


def strip_root(path, root: str) -> Column:
    """Path with ``root`` and the following '/' removed; null when outside the root.

    The comparison is exact and case-sensitive, with no percent decoding.
    """
    prefix = root.rstrip("/") + "/"
    p = _c(path)
    return F.when(p.startswith(prefix), F.substring(p, len(prefix) + 1, 1 << 30))


def has_image_extension(path) -> Column:
    pattern = r"(?i)\.(" + "|".join(IMAGE_EXTENSIONS) + r")$"
    return _c(path).rlike(pattern)


def unsafe_part(part) -> Column:
    """True when a value cannot be used as one folder or file name under a root."""
    p = _c(part)
    return F.coalesce(p.isNull() | (p == "") | (p == "..") | p.contains("/"), F.lit(True))


def target_path(root: str, category, image_id) -> Column:
    """``<root>/<category>/<image_id>.jpg``, the place an image is filed."""
    return F.concat(F.lit(root.rstrip("/") + "/"), _c(category), F.lit("/"), _c(image_id), F.lit(".jpg"))
