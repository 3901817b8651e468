"""Label classes used by the marts: exact matches on cleaned labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorelake.functions.text import _col
from scorelake.profile import DEFAULT_PROFILE, Profile


def is_good(c: Column | str = "label_capaian", profile: Profile = DEFAULT_PROFILE) -> Column:
    """True when the label is exactly one of the good labels ('baik')."""
    return F.coalesce(_col(c).isin(*profile.good_labels), F.lit(False))


def is_bad(c: Column | str = "label_capaian", profile: Profile = DEFAULT_PROFILE) -> Column:
    """True when the label is exactly one of the bad labels ('kurang', 'rendah')."""
    return F.coalesce(_col(c).isin(*profile.bad_labels), F.lit(False))


def label_class(c: Column | str = "label_capaian", profile: Profile = DEFAULT_PROFILE) -> Column:
    """'good', 'bad' or 'other' for a cleaned label."""
    return (F.when(is_good(c, profile), F.lit("good"))
            .when(is_bad(c, profile), F.lit("bad"))
            .otherwise(F.lit("other")))
