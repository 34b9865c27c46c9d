"""Image lists: the ``image_url`` column stores image paths joined by commas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def split_image_urls(text: Column | str) -> Column:
    """Split stored image text at every comma, keeping pieces exactly as stored.

    Spaces and empty pieces stay (``'x.jpg,, y.jpg'`` gives three pieces, a trailing comma
    a final ``''``), ``''`` gives an empty list and null stays null, so joining the pieces
    with commas gives back the stored text.
    """
    c = F.col(text) if isinstance(text, str) else text
    empty = F.array().cast(T.ArrayType(T.StringType()))
    return F.when(c == "", empty).otherwise(F.split(c, ",", -1))


def image_count(images: Column) -> Column:
    """Number of images, null for a null list (independent of the session's size settings)."""
    return F.when(images.isNull(), F.lit(None).cast("bigint")).otherwise(
        F.size(images).cast("bigint")
    )


def image_urls_json(images: Column) -> Column:
    """An image list as JSON array text, as the JSON export writes it."""
    return F.to_json(images)
