"""Made-up texts with odd content, for tests of the tokenizers."""

TEXTS = [
    "The quick brown fox isn't over the lazy dog's 1234567 bones.",
    "The quick brown fox isn't over the lazy dog's 1234567 bones.",
    None,
    "",
    " ",
    "   leading and trailing   ",
    "a <|endoftext|> b <s> </s> <unk> <0x41>",
    "tabs\tand\r\nlines\n\n\n  mixed    blanks \x1c\x1f\x85 x",
    "日本語のテキスト, émigré naïve, Привет мир, 🙂🙃 é",
    "a word joined by ▁ the mark of blanks",
    "zero\x00byte",
    "=" * 500 + "-=" * 300,
    "antidisestablishmentarianism" * 200,
    " the cat sat on the mat" * 3000,
]
