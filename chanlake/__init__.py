"""chanlake: a Spark-native warehouse for posts and images of public messaging channels.

The library reads a JSON lake of collected posts, loads and upserts them into a raw
message table, builds a star schema, enriches stored post images with object
detections, runs declared data-quality checks and serves reports, all as
composable DataFrame functions.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
