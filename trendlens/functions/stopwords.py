"""Stop-word lists used when counting important words.

Tokens are compared exactly, so the lists carry both the straight (') and the
curly (’, U+2019) apostrophe form of a contraction where one is meant.
"""

# The default stop list of the important-word report: 205 entries, in their
# customary order (pronouns and function words, then the report's additions).
DEFAULT_STOP_WORDS: tuple[str, ...] = tuple(
    """
    a about above after again against all am an and any are as at be because
    been before being below between both but by could did do don't don’t does
    doing down during each few for from further had has have having he he'd
    he’d he'll he’ll he's he’s her here here's here’s hers herself him himself
    his how how's how’s i i'd i’d i'll i’ll i'm i’m i've i’ve if in into is it
    it's it’s its itself let's let’s me more most my myself no nor of on once
    only or other ought our ours ourselves out over own same she she'd she’d
    she'll she’ll she's she’s should so some such than that that's that’s the
    their theirs them themselves then there there's there’s these they they'd
    they’d they'll they’ll they're they’re they've they’ve this those through
    to too under until up very was we we'd we’d we'll we’ll we're we’re we've
    we’ve were what what's what’s when when's when’s where where's where’s
    which while who who's who’s whom why why's with would you you'd you’d
    you'll you’ll you're you’re you've you’ve your yours yourself yourselves
    just not will get got really like can go see good great want know now one
    two
    """.split()
)

# Words the report adds on top of the base list: 21 entries.
REPORT_EXTRA_STOP_WORDS: tuple[str, ...] = tuple(
    """
    can don't don’t get go good got great it’s just know like no not now one
    really see two want will
    """.split()
)

# The base list (184 entries): the default list without the report's additions.
BASE_STOP_WORDS: tuple[str, ...] = tuple(
    w for w in DEFAULT_STOP_WORDS if w not in set(REPORT_EXTRA_STOP_WORDS)
)
