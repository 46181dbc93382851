"""URL builders for videos and images."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WATCH_URL_PREFIX = "https://video.example/watch?v="
THUMBNAIL_URL_PREFIX = "https://img.video.example/vi/"


def watch_url(video_id: Column | str) -> Column:
    """Build the URL of a video's watch page."""
    return F.concat(F.lit(WATCH_URL_PREFIX), video_id)


def thumbnail_url(video_id: Column | str, size: str = "mqdefault") -> Column:
    """Build the URL of the thumbnail that every video has. Size ``default`` is small and ``mqdefault`` is medium."""
    return F.concat(F.lit(THUMBNAIL_URL_PREFIX), video_id, F.lit(f"/{size}.jpg"))


def larger_artwork(url: Column | str) -> Column:
    """Rewrite the store's 100-pixel artwork URL to the 300-pixel version."""
    resized_url = F.replace(url, F.lit("100x100bb"), F.lit("300x300bb"))
    return F.replace(resized_url, F.lit("/100x100"), F.lit("/300x300"))
