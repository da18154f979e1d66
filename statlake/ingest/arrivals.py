"""Find unprocessed responses for incremental loads without reading already processed bodies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from statlake.operators.joins import MAX_BROADCAST_ROWS
from statlake.operators.sizing import spread
from statlake.sources.folders import ensure_checkpoint_dir

# Row weight per response for partition sizing, since the task that receives one also explodes it.
ROWS_PER_RESPONSE = 20


def get_unprocessed_responses(
    responses: DataFrame, processed: DataFrame
) -> DataFrame | None:
    """Return deduplicated responses whose ID is not in `processed`, or None if there are none.

    Only IDs are compared. Responses arrive roughly in ID order, so filtering on the range of new
    IDs lets the scan skip older files when reading the bodies.
    """
    ensure_checkpoint_dir(responses.sparkSession)
    new_ids = (
        responses.select("response_id")
        .subtract(processed.select("response_id"))
        .checkpoint()
    )
    id_stats = new_ids.agg(F.count("*"), F.min("response_id"), F.max("response_id"))
    count, min_id, max_id = id_stats.first()
    if not count:
        return None
    new_responses = responses.filter(col("response_id").between(min_id, max_id))
    keys = ["response_id"]
    n_rows = count * ROWS_PER_RESPONSE
    if count <= MAX_BROADCAST_ROWS:
        new_responses = spread(
            new_responses.join(broadcast(new_ids), keys, "left_semi"), keys, n_rows
        )
    else:
        # Catalyst would push a semi join below the repartition, shuffling the bodies twice.
        new_responses = spread(new_responses, keys, n_rows).join(
            new_ids.hint("shuffle_hash"), keys
        )
    return new_responses.dropDuplicates(keys)
