"""Composer credits on made-up tracks."""

from tablekit.plans import composers


def test_spellings_and_surnames_come_together(spark):
    texts = ["Ana  Lee", " ana lee /Bo Ray", "Ana Lee & Lee", "Ray; Cy Ray", "ROY, roy", None, " , ", "Mo Roy", "Ana Lee"]
    tracks = spark.createDataFrame([(i, t, 10**i) for i, t in enumerate(texts)], "TrackId long, Composer string, Milliseconds long")
    got = sorted(map(tuple, composers.credits(tracks).collect()))
    assert got == [
        ("Ana Lee", 4, 3, 1, 100000111),  # "Lee" can only be Ana Lee
        ("Bo Ray", 1, 0, 1, 10),
        ("Cy Ray", 1, 0, 1, 1000),
        ("Mo Roy", 2, 2, 0, 10010000),
        ("Ray", 1, 0, 1, 1000),  # may be Bo or Cy
    ]
    assert composers.credits(tracks.where("false")).count() == 0
