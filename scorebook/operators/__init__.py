"""DataFrame operators with no baseball in them."""

from scorebook.operators.dedup import keep_last_per_key, key_collisions, last_per_key, row_hash
from scorebook.operators.latest import last_by
from scorebook.operators.sketches import approx_distinct, approx_distinct_by, approx_quantiles

__all__ = ["keep_last_per_key", "key_collisions", "last_per_key", "row_hash", "last_by", "approx_distinct",
           "approx_distinct_by", "approx_quantiles"]
