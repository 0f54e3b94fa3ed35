from daybook.operators.graphs import EDGES_PER_CHUNK_CONF
from daybook.operators.joins import MAX_BROADCAST_BYTES_CONF
from daybook.operators.ordered import BLOCK_ROWS_CONF

# Force small datasets through the large-data code paths: groups are split and joins shuffle instead of broadcasting.
LARGE_DATA_CONF = {
    BLOCK_ROWS_CONF: "7",
    MAX_BROADCAST_BYTES_CONF: "0",
    EDGES_PER_CHUNK_CONF: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
