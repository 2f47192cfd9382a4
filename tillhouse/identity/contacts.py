"""Normalise contact details into match keys. Values unsuitable for matching become null."""

from pyspark.sql import Column
from pyspark.sql.functions import length, lower, replace, when

from tillhouse.functions.text import extract_digits, is_email

MIN_PHONE_DIGITS = 7


def email_key(email: Column) -> Column:
    """Return the lower-cased e-mail address, or null if it is invalid."""
    return when(is_email(email), lower(email))


def phone_key(phone: Column) -> Column:
    """Return the phone number's digits, or null if too short or a repeated-digit placeholder such as 0000000000."""
    digits = extract_digits(phone)
    has_different_digits = replace(digits, digits.substr(1, 1)) != ""
    return when((length(digits) >= MIN_PHONE_DIGITS) & has_different_digits, digits)
