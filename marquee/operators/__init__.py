"""Reusable DataFrame operators the jobs are composed from."""

from marquee.operators.latest import latest_per_key
from marquee.operators.previous_day import previous_day_value
from marquee.operators.ranking import rank_within_groups
from marquee.operators.runs import consecutive_day_runs
from marquee.operators.scaling import min_max_scale_within
from marquee.operators.tags import explode_tags
from marquee.operators.topn import top_n_per_group

__all__ = [
    "latest_per_key", "previous_day_value", "rank_within_groups", "consecutive_day_runs",
    "min_max_scale_within", "explode_tags", "top_n_per_group",
]
