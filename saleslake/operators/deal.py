"""Order lines dealt over many tasks before they are grouped by order.

A group for each order leaves nearly as many rows as there are lines, so the table that a task
fills while it groups grows with the lines the task has read: with whole files, for large files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

PARTITIONS = 200


def deal_lines(lines: DataFrame) -> DataFrame:
    """The same rows, dealt by order id over ``PARTITIONS`` or the session's number of shuffle partitions, if that is higher.

    Groups that include the order id are then formed where the lines are, without another shuffle. The number
    is given, as adaptive execution would otherwise join the partitions again. All lines of one order meet in one
    task, which holds a group for them, not the lines.
    """
    session = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lines.repartition(max(PARTITIONS, session), "order_id")
