"""Reference data for person name detection and surrogate generation, by script and gender."""

from parcelcast.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

FEMALE = "female"
MALE = "male"
UNKNOWN = "unknown"

# Common given names.
GIVEN_NAMES = {
    (
        "LATIN",
        FEMALE,
    ): """Alice Anna Barbara Camille Carmen Claire Claudia Elena Elizabeth Emily Emma Fatima Hannah
        Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María Marie Mary Monika Nathalie
        Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula""".split(),
    (
        "LATIN",
        MALE,
    ): """Ahmed Andreas Andrew Antonio Bob Carlos Charles Christopher Daniel David François George Hans
        Jacques James Javier John José Joseph Juan Jürgen Klaus Louis Luis Manuel Matthew Michael Miguel Mohammed Paul
        Peter Pierre Rahul Richard Robert Stefan Thomas William Wolfgang""".split(),
    (
        "LATIN",
        UNKNOWN,
    ): "Alex Avery Casey Dominique Jamie Jordan Morgan Quinn Riley Robin Sam Taylor".split(),
    (
        "CYRILLIC",
        FEMALE,
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "CYRILLIC",
        MALE,
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("CYRILLIC", UNKNOWN): "Валя Женя Саша Шура".split(),
    ("GREEK", FEMALE): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "GREEK",
        MALE,
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}

# Honorifics that precede a name.
TITLES = {
    FEMALE: "Mrs Ms Miss Frau Madame Mme Señora Sra госпожа κυρία".split(),
    MALE: "Mr Herr Monsieur Señor господин κύριος".split(),
    UNKNOWN: "Dr Mx Prof".split(),
}

# Phrases that are followed by a person's name.
INTRODUCTIONS = (
    "my name is",
    "full name:",
    "sincerely,",
    "kind regards,",
    "best regards,",
    "mein name ist",
    "ich heiße",
    "je m'appelle",
    "me llamo",
    "меня зовут",
)

# Surrogate surnames combine syllables built from these consonants and vowels with one of the endings below.
SYLLABLE_LETTERS = {
    "LATIN": ("bdfghklmnprstvw", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу"),
    "GREEK": ("βγδκλμνπρστ", "αειο"),
}
SURNAME_ENDINGS = {
    "LATIN": {UNKNOWN: ("ley", "ton", "son", "man", "ford", "well", "ner", "rez")},
    "CYRILLIC": {
        FEMALE: ("нова", "рева", "лина"),
        MALE: ("нов", "рев", "лин"),
        UNKNOWN: ("ненко", "вич"),
    },
    "GREEK": {
        FEMALE: ("πούλου", "δάκη"),
        MALE: ("δόπουλος", "δάκης"),
        UNKNOWN: ("νόγλου",),
    },
}
