"""Generate synthetic PII values in common real-world formats, and non-PII values that resemble them.

In a format template, # is a digit, % a digit from 2 to 9 and ^ a hex digit. ? is a valid Luhn check digit and ! an
invalid one, and ``<name>`` expands to an entry of ``FORMAT_PARTS``. Alternatives are separated by ``|``.
"""

import random
import re
import string
from functools import cache

# Formats that count as PII unless the surrounding context indicates otherwise.
DISTINCTIVE_FORMATS = {
    "email": """<box>@<host>.<tld> | <box><at><host><dot><tld> | <box><at><host>.<tld>
        | <box><at><word><dot><host><dot><tld> | <box> <spoken_at> <host> <spoken_dot> <tld>
        | <word>.<word> at <host>.<tld> | <word>## at <host>.<tld>""",
    "ip": """<byte>.<byte>.<byte>.<byte> | <byte>[.]<byte>[.]<byte>[.]<byte> | <byte>.<byte><dot><byte>.<byte>
        | <byte> dot <byte> dot <byte> dot <byte> | 2001:db8::^^^^:^^ | 2^^^:^^^:^^^^:^:^^^^:^^:^^^^:^^^^
        | 2^^^:^^^^:^^^^::^ | fd^^:^^^^::^^^:^^^^:^^^^ | 2^^^:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^ | 2^^^:^^^^::^^^^""",
    "card": """4##############? | 5### #### #### ###? | 4###-####-####-###? | 6###.####.####.###? | 37## ###### ####?
        | 34##.######.####? | 5###.####.####.###?""",
    "phone": """+1 (###) %##-#### | +%# ## #### #### | +%########## | +%## ### ### | +%# (0)%# / #######
        | (%##) %##-#### | %##-%##-#### | %##.%##.#### | %## %## #### | 1-%##-%##-#### | 1 (%##) %##-#### | 07### ######
        | 0%# #### #### | 01## ### #### | (0%#) #### #### | (01###) ###### | 0%# ######## | 0%##/####### | 01## ########
        | 0%###-##### | 0%## / ## ## ## | 0% ## ## ## ## | 0%.##.##.##.## | 9## ## ## ## | 6## ## ## ## | 9# ### ## ##
        | 00%# %# #### #### | 00%# %######## | 0<area><gap><local> | 0<area> <local> | (0<area>) <local>
        | (%<area>) <local>""",
}
# Formats that count as PII only when the surrounding context indicates it.
AMBIGUOUS_FORMATS = {
    "email": "<word> at <host>.<tld> | <role> at <host>.<tld>",
    "phone": """%##%###### | 0%######## | 0########## | %######## | %####### | %###### | 6## ### ### | 9## ### ###
        | %##-#### | %### #### | %#### ##### | 1## #### #### | %<area> <local> | %<area>-<local> | %# #### ####""",
}
NON_PII_FORMATS = {
    "code": """###############! | 4##############! | #### #### #### ###! | ####-####-####-###! | ####.####.####.###!
        | ############# | ########### | ########## | ######## | 000###### | <year>-####-### | <year>/###### | ####-####
        | 978-#-###-#####-# | #-###-#####-# | #####-#### | ###-#######-####### | ### ### ### ##### | ##-#######
        | 1######### | #.#.%###.## | 1#.#.#####.#### | 1##.0.####.### | AB######### | X-######## | ^^a########b^^
        | #######-QZ | FR## #### #### #### #### ## | /item/########## | ?id=######### | 10.####/####### | #### #### ####
        | ###-###-###""",
    "amount": """% ### ### | %# ### ### | %## ### ### | %## ### 000 | % ### ### ### | %.###.### | %##.###.###
        | %#.###.000 | %###### | %##000000 | %#####.## | %# ###.## | #.####### | %#.###### | -1##.####### | 0.0#######
        | +#.####### | +%## ### | %## - %### | %###-%#### | %# %# %# %# %# | 0% 1# 2# 3# 4# | # # # ## ## ## ##
        | 1## 2## 3## 4## | #.## #.## #.##""",
    "moment": """<year>-<year> | <year> - <year> | <year>/<year> | <year>-<month>-<day> | <day>.<month>.<year>
        | <month>/<day>/<year> | <day>/<month>/<year> | <day>-<month>-<year> | <year>/<month>/<day> | <year><month><day>
        | %.<month>.<year> | <day> <month> <year> | <year>-<month>-<day> <hour>:<minute>
        | <day>.<month>.<year> <hour>:<minute> | <day>.<month>. - <day>.<month>.<year>
        | <day>.<month>.2# - <day>.<month>.2# | <year> <year> <year> | <hour>:<minute>:<minute>
        | <hour>:<minute>:<minute>:<hour> | <hour>.<minute>-<hour>.<minute> | <hour>.00 - <hour>.30 | <hour>00-<hour>00
        | <hour>30-<hour>00 | %:%:% | ^^:^^:^^:^^:^^:^^ | face::add | ::ffff""",
    "place": """<stop> at <host>.<tld> | <stop> at www.<host>.<tld> | <word> at www.<host>.<tld>
        | <stop> at <word>.<ending> | <word> at <word>.<ending> | <stop> at <host>.<tld>/<word>
        | <word> at <word>.<word>.<word>.<word> | <stop> at <word>.<host>.<tld> | <stop> at <word> point <word>
        | <stop> @ <word>.<word>""",
}
FORMAT_PARTS = {
    "area": "% | %# | %# | 1# | 1## | %## | %###",
    "local": """### #### | #### #### | ### ### | ###### | ####### | ### ## ## | ## ## ## | ####-#### | ###-####
        | ##### ####""",
    "gap": "- | / | . | <space>/<space> | <space>-<space>",
    "year": "19## | 200# | 201# | 202#",
    "month": "0% | 01 | 10 | 11 | 12",
    "day": "0% | 01 | 1# | 2# | 30",
    "hour": "0# | 1# | 2#",
    "minute": "0# | 1# | 3# | 4# | 5#",
    "box": "<word> | <word>.<word> | <word>_<word> | <word>## | <role>",
    "role": "info | support | sales | admin | office | hello | kontakt | webmaster | jobs | help",
    "host": "<word> | <word> | <word>-<word> | gmail | outlook",
    "tld": "com | com | org | net | edu | de | fr | es | io | info | ch | nl",
    "ending": "pdf | txt | html | js | md | json | csv | exe | png | cpp",
    "at": """[at] | (at) | <space>[at]<space> | <space>(at)<space> | [AT] | <space>@<space> | [@] | {at} | (ät)
        | <space>-at-<space>""",
    "dot": "[dot] | (dot) | <space>[dot]<space> | <space>(dot)<space> | [.] | (.) | [punkt] | <space>dot<space>",
    "spoken_at": "at | at | AT | ät | arobase | chez | arroba",
    "spoken_dot": "dot | dot | DOT | punkt | point | punto",
    "stop": """us | me | them | it | more | online | available | found | look | looking | works | hosted | out | here
        | now | today | free | sale | website | page | details | information | article | apply | register | shop | visit
        | posted""",
}

_PLACEHOLDER_CHARS = {
    "#": string.digits,
    "%": string.digits[2:],
    "^": "0123456789abcdef",
}


@cache
def choices(alternatives: str) -> list[str]:
    return [choice.strip() for choice in alternatives.split("|")]


def generate_value(formats: str, rng: random.Random) -> str:
    """Generate a random value from one of the ``|``-separated templates in ``formats``."""
    text = ""
    for token in re.findall(r"<\w+>|.", rng.choice(choices(formats))):
        if token == "<word>":
            text += generate_word(rng)
        elif token == "<byte>":
            text += str(rng.randrange(256))
        elif token == "<space>":
            text += " "
        elif len(token) > 1:
            text += generate_value(FORMAT_PARTS[token[1:-1]], rng)
        elif token in "?!" and text:
            text += str(
                (_luhn_check_digit(text) + (rng.randint(1, 9) if token == "!" else 0))
                % 10
            )
        else:
            text += rng.choice(_PLACEHOLDER_CHARS.get(token, token))
    return text


def generate_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))


def _luhn_check_digit(number: str) -> int:
    weighted_digits = [
        int(digit) * (2 - i % 2)
        for i, digit in enumerate(reversed(re.findall("[0-9]", number)))
    ]
    return -sum(value // 10 + value % 10 for value in weighted_digits) % 10
