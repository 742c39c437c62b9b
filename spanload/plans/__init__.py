"""Range planning: profiles, running weights, balanced buckets and range assignment."""

from spanload.plans.assign import assign_ranges, range_lookup
from spanload.plans.ranges import (
    KeyProfile,
    RangePlan,
    balanced_buckets,
    plan_block_ranges,
    plan_ranges,
    range_bounds,
    running_weight,
    size_profile,
)

__all__ = [
    "KeyProfile", "RangePlan", "assign_ranges", "balanced_buckets", "plan_block_ranges",
    "plan_ranges", "range_bounds", "range_lookup", "running_weight", "size_profile",
]
