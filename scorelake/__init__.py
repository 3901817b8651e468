"""scorelake: a Spark-native scorecard engine for regional school report cards.

Workbooks of indicator results are reshaped into a long bronze table, cleaned
into partitioned silver, and summarised into gold marts and analyses. Every
step is a DataFrame function, so Catalyst plans and distributes the work.
"""

from scorelake.profile import Profile, DEFAULT_PROFILE

__all__ = ["Profile", "DEFAULT_PROFILE"]
