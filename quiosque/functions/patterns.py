"""Value patterns used by quality metrics and classification rules."""

# An e-mail address whose last label has two to four letters; the dot before
# the last label is a literal dot.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,4}$"

# A place key: three characters, a dash, three or four, '@', three, a dash,
# three, a dash and anything after.
PLACEKEY_PATTERN = (
    r"^[a-zA-Z0-9\d]{3}-[a-zA-Z0-9\d]{3,4}@[a-zA-Z0-9\d]{3}-[a-zA-Z0-9\d]{3}-.*$")

# Column names that the custom place-key rule accepts (a regular expression,
# matched ignoring case).
PLACEKEY_NAME_PATTERN = "PLACEKEY*"
