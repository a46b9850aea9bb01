"""Which requests and users the request and validation jobs take in."""

import json
from propspark.plans import jobs


def test_every_valid_request_is_answered(spark, small):
    valid = jobs.validate_requests(spark, small).where("error is null").select("request_id")
    answered = jobs.recommend_filtered(spark, small).select("request_id").distinct()
    served = jobs.apply_request_filters(spark, small).select("request_id").distinct()
    assert answered.join(valid, "request_id", "left_anti").count() == 0
    assert served.join(answered, "request_id", "left_anti").count() == 0
    other = spark.read.parquet(f"{small}/rec_requests.parquet").where("endpoint like 'GET%'")
    assert other.join(answered, "request_id", "left_semi").count() > 0
