"""Test that k-means feature vectors are split into partitions of bounded size."""

from pyspark.ml.clustering import KMeans

from halfstar.learning import segments
from halfstar.runtime import literal_table


def test_kmeans_partition_count_scales_with_uncompressed_vector_size(
    spark, monkeypatch
):
    movies = [(i, "t", genre) for i, genre in enumerate("ab")]
    catalogue_df = literal_table(
        spark, movies, "movie_id BIGINT, title STRING, genres STRING"
    )
    ratings_df = spark.range(600).selectExpr("id AS user_id", "id % 2 AS movie_id")
    partition_counts, original_fit = [], KMeans.fit

    def record_and_fit(kmeans, features_df):
        partition_counts.append(features_df.rdd.getNumPartitions())
        return original_fit(kmeans, features_df)

    monkeypatch.setattr(KMeans, "fit", record_and_fit)
    monkeypatch.setattr(segments, "VALUES_PER_TASK", 200)
    members_df = segments.segment_users(ratings_df, catalogue_df, k=2).members
    assert [n for _, n in members_df.groupBy("segment").count().collect()] == [300, 300]
    assert set(partition_counts) == {6}
