"""The emoji pattern.

It works by Unicode block: a regional-indicator pair (a flag), a keycap, or a
base symbol followed by its modifiers (variation selector, skin tone, tag
characters) and any zero-width-joined parts.  Each match is kept whole.  The
syntax is valid for both Java regular expressions and RE2.
"""

# Base symbols: pictographs, dingbats and the few stand-alone emoji below U+2B56.
EMOJI_BASE = (
    r"[\x{1F000}-\x{1F1E5}\x{1F200}-\x{1FAFF}\x{2600}-\x{27BF}\x{231A}\x{231B}"
    r"\x{23E9}-\x{23FA}\x{2B05}-\x{2B07}\x{2B1B}\x{2B1C}\x{2B50}\x{2B55}]"
)
# Modifiers: variation selector 16, skin tones, tag characters.
EMOJI_MOD = r"[\x{FE0F}\x{1F3FB}-\x{1F3FF}\x{E0020}-\x{E007F}]"
# A flag, a keycap, or a base with modifiers and joined parts.
EMOJI_PATTERN = (
    r"[\x{1F1E6}-\x{1F1FF}]{2}"
    r"|[0-9#*]\x{FE0F}?\x{20E3}"
    rf"|{EMOJI_BASE}{EMOJI_MOD}*(?:\x{{200D}}{EMOJI_BASE}{EMOJI_MOD}*)*"
)
