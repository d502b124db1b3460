"""epipanel: stratified spatio-temporal case-count analytics on Spark.

Raw stay records become gap-free month x county x age-group panels with census
denominators; contact and distance structures become edge tables; seasonal and
endemic-epidemic models are scored and fitted with distributed sums; posterior
draws are summarised and diagnosed. Every step is a DataFrame transformation.
"""

from epipanel.study import Study

__all__ = ["Study"]
