"""The built-in persona catalog."""

# Fields: key, name, description, strategy, interpretation, opportunity, marketing advice, retention advice.
DEFAULT_CATALOG = [
    (
        "vip",
        "Top Spenders",
        "They earn a lot and spend a lot.",
        "Give them service that nobody else offers.",
        "A small group that brings in an outsized share of revenue.",
        "Premium ranges and paid services.",
        "Personal invitations, previews and limited editions.",
        "Assign a contact person, and act quickly when visits thin out.",
    ),
    (
        "saver",
        "Careful Earners",
        "They could spend more than they do.",
        "Show that a purchase is worth its price.",
        "Their money goes elsewhere or stays in the bank.",
        "Even a slightly larger share of their budget is a large sum.",
        "Lead with durability, guarantees and comparisons.",
        "Write seldom, and only with something useful.",
    ),
    (
        "impulsive",
        "Keen Shoppers",
        "They spend a lot for what they earn.",
        "Keep the range fresh and buying easy.",
        "They shop for pleasure and decide on the spot.",
        "Frequent small purchases, and word of mouth.",
        "New arrivals, short promotions and social media.",
        "Reward visits, and help them stay within their means.",
    ),
    (
        "budget",
        "Thrifty Shoppers",
        "They earn little and spend with care.",
        "Be reliably affordable.",
        "They come for necessities and compare prices.",
        "Own brands and multipacks.",
        "Plain price messages through inexpensive channels.",
        "Keep staples in stock and prices steady.",
    ),
    (
        "mainstream",
        "Steady Regulars",
        "They earn and spend about the average.",
        "Give them reasons to come a little more often.",
        "The broad middle that provides most of the footfall.",
        "One more item per visit adds up across so many people.",
        "Seasonal campaigns and offers across departments.",
        "A simple points program with rewards within reach.",
    ),
]
