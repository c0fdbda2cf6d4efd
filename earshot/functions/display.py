"""Display values derived from totals and catalog records.

All are built-in column expressions, applied to whole tables. Rounding is done
on exact integers (half up) and only the final division is in double, so no
binary-fraction artefacts leak into the shown values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
# Width and height shown for an image whose size is not recorded.
DEFAULT_IMAGE_SIZE = 300


def floor_div(numerator: Column, denominator: int) -> Column:
    """Integer division of a 64-bit value, exact (no detour through double).

    Truncation equals the floor here because totals are never negative.
    """
    return F.call_function("div", numerator, F.lit(denominator))


def rounded_hours(total_ms: Column) -> Column:
    """Whole hours, halves rounding up: floor((ms + 1800000) / 3600000)."""
    return floor_div(total_ms + F.lit(MS_PER_HOUR // 2), MS_PER_HOUR)


def hours_unit(hours: Column) -> Column:
    """'hour' for exactly one hour, otherwise 'hours'; NULL stays NULL."""
    return F.when(hours == 1, F.lit("hour")).when(hours.isNotNull(), F.lit("hours"))


def _hundredths(total_ms: Column, unit_ms: int) -> Column:
    step = unit_ms // 100
    return floor_div(total_ms + F.lit(step // 2), step).cast("double") / F.lit(100.0)


def total_hours(total_ms: Column) -> Column:
    """Hours with two decimals, halves up: floor((ms + 18000) / 36000) / 100."""
    return _hundredths(total_ms, MS_PER_HOUR)


def total_days(total_ms: Column) -> Column:
    """Days with two decimals, halves up: floor((ms + 432000) / 864000) / 100."""
    return _hundredths(total_ms, MS_PER_DAY)


def _capitalised(word: Column) -> Column:
    """The first character in upper case (``ß`` becomes ``SS``), the rest in lower case."""
    return F.concat(F.upper(F.substring(word, 1, 1)), F.lower(F.substring(word, 2, 2**31 - 1)))


def genre_label(genres: Column) -> Column:
    """Genres joined with ', ', each space-separated word capitalised.

    Only spaces separate words, so 'r&b' gives 'R&b' and 'k-pop' 'K-pop'.
    """
    return F.array_join(
        F.transform(genres, lambda genre: F.array_join(F.transform(F.split(genre, " "), _capitalised), " ")), ", "
    )


def artist_credits(artists: Column) -> Column:
    """Credited artist names in order, joined with ', ' (NULL names skipped)."""
    return F.array_join(F.transform(artists, lambda a: a["name"]), ", ")


def first_image(images: Column) -> Column:
    """The first image with missing sizes defaulted; NULL for an empty list."""
    first = F.get(images, 0)
    return F.when(
        first.isNotNull(),
        F.struct(
            first["url"].alias("url"),
            F.coalesce(first["width"], F.lit(DEFAULT_IMAGE_SIZE)).alias("width"),
            F.coalesce(first["height"], F.lit(DEFAULT_IMAGE_SIZE)).alias("height"),
        ),
    )
