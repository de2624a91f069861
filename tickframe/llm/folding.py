"""Normalization of text obfuscated to evade word filters: homoglyphs, leetspeak and invisible characters."""

import re
import unicodedata

# Cyrillic and Greek homoglyphs, mapped by position to the Latin letters they resemble.
_CONFUSABLES = {
    "АВЕЅІЈКМНОРСТУХавеѕіјкмнорстухһԁԛԝ": "abesijkmhopctyxabesijkmhopctyxhdqw",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαβεηικνορτυχω": "abezhikmnoptyxabenikvoptuxw",
}
# The soft hyphen and the zero-width spaces and joiners.
_INVISIBLE_CHARACTERS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# Digits and symbols, mapped to the letters they represent.
_LEETSPEAK = str.maketrans("01345789!$@", "oieastbgisa")

_HOMOGLYPHS = str.maketrans(
    "".join(_CONFUSABLES), "".join(_CONFUSABLES.values()), _INVISIBLE_CHARACTERS
)
_ANY_HOMOGLYPH = re.compile(f"[{''.join(map(chr, _HOMOGLYPHS))}]")
_LEETSPEAK_RUN = re.compile(r"[0-9!$@]+")
_WORD = re.compile(r"[^\W_]+")


def fold_text(text: str) -> str:
    """Return the text as normalized lowercase words, each with a space before and after it.

    Accents are preserved because they distinguish words. Numbers and trailing symbols are not decoded as leetspeak.
    """
    text = unicodedata.normalize("NFKC", text)
    if _ANY_HOMOGLYPH.search(text):
        text = text.translate(_HOMOGLYPHS)
    return " ".join(
        ["", *_WORD.findall(_LEETSPEAK_RUN.sub(_decode_leetspeak, text.lower())), ""]
    )


def _decode_leetspeak(run: re.Match) -> str:
    text = run.string
    follows_letter = text[max(0, run.start() - 1) : run.start()].isalpha()
    if text[run.end() : run.end() + 1].isalpha():
        return run[0].translate(_LEETSPEAK)
    return (
        run[0].rstrip("!$@").translate(_LEETSPEAK) + " " if follows_letter else run[0]
    )
