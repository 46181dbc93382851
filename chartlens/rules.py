"""Business constants, and the weights, windows and limits that jobs accept as arguments."""

from dataclasses import dataclass

# Platform names of the store chart, the streaming chart and the weekly broadcast chart.
STORE_PLATFORM = "apple"
STREAMING_PLATFORM = "line"
WEEKLY_PLATFORM = "spaceshower"

# Placeholder agency for all independent artists.
INDEPENDENT_AGENCY = "OTHER"

# Labels for chart positions not attributed to an agency: "unregistered" and "unregistered K-pop".
UNREGISTERED = "(未登録)"
UNREGISTERED_IN_GENRE = "(未登録K-pop)"

# The store's ID for the tracked genre, and the video site's ID for its music category.
TRACKED_GENRE_ID = "51"
MUSIC_CATEGORY_ID = "10"


@dataclass(frozen=True)
class ScoringRules:
    """Parameters for converting chart positions to points and combining them with audience metrics into a score."""

    store_countries: tuple[str, ...] = ("jp", "kr")
    lookback_days: int = 7
    weekly_issues: int = 2
    chart_weight: float = 0.7
    audience_weight: float = 0.3
    score_decimals: int = 6
    song_list_size: int = 20
    momentum_days: int = 3
    new_entry_bonus: int = 20
    climb_bonus_limit: int = 50


@dataclass(frozen=True)
class IndexRules:
    """The size of the independent-artist index, and the worst pool rank at which an existing member is retained."""

    size: int = 15
    stay_rank: int = 17
    scoring: ScoringRules = ScoringRules()

    def __post_init__(self) -> None:
        if not 0 < self.size <= self.stay_rank:
            raise ValueError(
                "the index size must be positive and no greater than stay_rank"
            )


@dataclass(frozen=True)
class VideoRules:
    """Parameters for classifying music videos and normalizing their views by age."""

    # Title regex patterns, unanchored and case-insensitive. A space matches optional whitespace.
    music_video_terms: tuple[str, ...] = (
        "mv",
        "m/v",
        "music video",
        "official",
        "뮤직 비디오",
        "공식",
    )
    excluded_terms: tuple[str, ...] = (
        "live",
        "concert",
        "tour",
        "behind the scenes",
        "making",
        "interview",
        "vlog",
        "episode",
        r"ep\.? \d",
        "radio",
        "podcast",
        "reaction",
        "highlight",
        "full album",
        "dance practice",
        "choreography practice",
        "scheduled",
        "countdown",
        "unboxing",
        "fan cam",
        "직캠",
    )
    max_duration_sec: int = 600
    newest_uploads: int = 50
    list_size: int = 10
    age_offset_days: int = 7
    unknown_age_days: int = 30
    title_boost: float = 1.35
    category_boost: float = 1.15


@dataclass(frozen=True)
class ReportRules:
    """The report title, video list sizes and parameters for calculating video age."""

    title: str = "Chart and audience report"
    trending_size: int = 80
    most_viewed_size: int = 200
    age_offset_days: int = 7
    unknown_age_days: int = 14


@dataclass(frozen=True)
class AlertRules:
    """Thresholds at which an artist's metrics trigger an alert."""

    milestone_step: int = 1_000_000
    growth_factor: float = 2.0
    pageview_factor: float = 3.0
    promotion_days: int = 14


SCORING_RULES = ScoringRules()
INDEX_RULES = IndexRules()
VIDEO_RULES = VideoRules()
REPORT_RULES = ReportRules()
ALERT_RULES = AlertRules()
