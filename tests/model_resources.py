"""Print the CPUs per task before, during and after an inference stage that requests two CPUs.

Spark only honours resource profiles on a local master when started in testing mode, so this script
runs in a separate process.
"""

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from reelbook.operators.models import WithResources
from reelbook.operators.speech import transcribe_audio


def cpus(*_):
    return str(TaskContext.get().cpus())


def with_cpus_column(df, name):
    def append_cpus(batches):
        return (
            batch.append_column(name, pa.repeat(cpus(), len(batch)))
            for batch in batches
        )

    return df.mapInArrow(append_cpus, df.withColumn(name, F.lit("")).schema)


if __name__ == "__main__":
    settings = {
        "spark.driver.extraJavaOptions": "-Dspark.testing=true",
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.enabled": "false",
    }
    spark = SparkSession.builder.master("local[2]").config(map=settings).getOrCreate()
    audio = with_cpus_column(
        spark.sql("SELECT 'v' video_id, 0 stream_no, X'01' content"), "before"
    )
    heard = transcribe_audio(audio, WithResources.per_task(lambda: cpus, cpus=2))
    (row,) = with_cpus_column(heard.repartition(1), "after").collect()
    print(row.before, row.text, row.after)
