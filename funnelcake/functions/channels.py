"""Marketing channel rules as JVM-side CASE expressions (no UDF).

``channel_group`` assigns the channel of a session from its source, medium
and campaign by 17 ordered rules; the first rule that holds wins and the
export's own default group is the fallback.  A NULL input only makes its own
tests unknown, so an OR branch on another column can still match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source and medium patterns of the channel rules (lower-cased inputs, regex "find" semantics).
SHOPPING_SOURCES = "alibaba|amazon|google shopping|shopify|etsy|ebay|stripe|walmart"
SHOPPING_CAMPAIGN = "^(.*(([^a-df-z]|^)shop|shopping).*)$"
SEARCH_SOURCES = "baidu|bing|duckduckgo|ecosia|google|yahoo|yandex"
PAID_SOCIAL_SOURCES = ("social_ads_|social_|badoo|facebook|fb|instagram|linkedin|pinterest|tiktok|twitter|"
                       "whatsapp|social|ads")
SOCIAL_SOURCES = "badoo|facebook|fb|instagram|linkedin|pinterest|tiktok|twitter|whatsapp|social"
VIDEO_SOURCES = "dailymotion|disneyplus|netflix|youtube|vimeo|twitch|vimeo|youtube"
PAID_MEDIUM = "^(.*cp.*|ppc|paid.*)$"
PAID_SOCIAL_MEDIUM = "^(.*cp.*|ppc|facebook|paid.*)$"
DISPLAY_MEDIUMS = ["display", "banner", "expandable", "interstitial", "cpm"]
SOCIAL_MEDIUMS = ["social", "social-network", "social-media", "sm", "social network", "social media", "facebook"]
EMAIL_SOURCES = "email|e-mail|e_mail|e mail|Emailer|emailer|mail"
EMAIL_MEDIUMS = "email|e-mail|e_mail|e mail"

CHANNELS = ["Referral", "Direct", "Cross-network", "Paid Shopping", "Paid Search", "Paid Social", "Paid Video",
            "Display", "Organic Shopping", "Organic Social", "Organic Video", "Organic Search", "Email",
            "Affiliates", "Audio", "SMS", "Mobile Push Notifications"]


def channel_rules(source: Column, medium: Column, campaign: Column) -> list[tuple[str, Column]]:
    """The ordered (channel, condition) pairs."""
    s, m, c = F.lower(source), F.lower(medium), F.lower(campaign)
    paid = m.rlike(PAID_MEDIUM)
    shopping = s.rlike(SHOPPING_SOURCES) | c.rlike(SHOPPING_CAMPAIGN)
    return [
        ("Referral", m == "referral"),
        ("Direct", (s == "(direct)") & m.isin("(not set)", "(none)")),
        ("Cross-network", c.rlike("cross-network")),
        ("Paid Shopping", shopping & paid),
        ("Paid Search", s.rlike(SEARCH_SOURCES) & paid),
        ("Paid Social", s.rlike(PAID_SOCIAL_SOURCES) & m.rlike(PAID_SOCIAL_MEDIUM)),
        ("Paid Video", s.rlike(VIDEO_SOURCES) & paid),
        ("Display", m.isin(*DISPLAY_MEDIUMS)),
        ("Organic Shopping", shopping),
        ("Organic Social", s.rlike(SOCIAL_SOURCES) | m.isin(*SOCIAL_MEDIUMS)),
        ("Organic Video", s.rlike(VIDEO_SOURCES) | m.rlike("^(.*video.*)$")),
        ("Organic Search", s.rlike(SEARCH_SOURCES) | (m == "organic")),
        ("Email", s.rlike(EMAIL_SOURCES) | m.rlike(EMAIL_MEDIUMS)),
        ("Affiliates", m == "affiliate"),
        ("Audio", m == "audio"),
        ("SMS", s.like("%sms%")),
        ("Mobile Push Notifications", m.like("%push") | m.rlike("mobile|notification")),
    ]


def channel_group(source: Column, medium: Column, campaign: Column, default: Column) -> Column:
    """Channel of a session by the ordered rules, else ``default``."""
    expr = None
    for name, cond in channel_rules(source, medium, campaign):
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(default)


# Priority of a channel group when several touch a user (lower wins), by substring of the group name.
PRIORITY_RULES = [
    ("Word of Mouth", 1), ("Referral", 1), ("Organic Social", 2), ("Paid Social", 2), ("Affiliate", 4),
    ("Paid Search", 5), ("Email", 6), ("Organic Search", 7), ("ChatGPT", 8), ("Direct", 9),
]

# Label of the user's best priority; other priorities keep the channel group itself.
PRIORITY_LABELS = {1: "Word of Mouth/Referral", 2: "Social", 4: "Affiliate", 5: "Paid Search", 6: "Email",
                   7: "SEO", 8: "ChatGPT", 9: "Direct"}


def channel_priority(group: Column) -> Column:
    """Priority 1..9 of a channel group, 99 when no rule matches."""
    expr = None
    for text, prio in PRIORITY_RULES:
        cond = group.contains(text)
        expr = F.when(cond, prio) if expr is None else expr.when(cond, prio)
    return expr.otherwise(99)


def priority_label(priority: Column, group: Column) -> Column:
    """Custom channel label of a best priority; unlabelled priorities keep ``group``."""
    expr = None
    for prio, label in PRIORITY_LABELS.items():
        expr = F.when(priority == prio, label) if expr is None else expr.when(priority == prio, label)
    return expr.otherwise(group)
