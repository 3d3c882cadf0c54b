from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablewright.llm.execution import prepare_workers
from tests.support import create_session


@pytest.mark.parametrize(
    "settings, megabytes",
    [({}, 3), ({"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}, 8)],
)
def test_limits_arrow_batch_size_unless_overridden(spark, settings, megabytes):
    session = create_session(spark, settings)
    prepare_workers(session)
    texts = session.range(2_000, numPartitions=1).select(
        F.repeat(F.lit("x"), 10_000).alias("text")
    )
    batch_sizes = texts.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n long",
    )
    assert batch_sizes.agg(F.max("n")).first()[0] == pytest.approx(
        megabytes << 20, rel=0.05
    )
