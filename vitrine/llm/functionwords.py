"""The most frequent function words of some languages: text has many, menus and lists have few."""

FUNCTION_WORDS = {
    "en": "the of and to in is was for that with as on be by this from are it an or at not have has he you but which they we".split(),
    "de": "der die das und ist nicht von mit sich auf für ein eine im den zu des auch in dem als es an werden aus er hat dass sie nach".split(),
    "fr": "le la les de des et un une que est dans qui pour sur avec du en au par ce il ne pas plus se son sont aux ou mais".split(),
    "es": "el la los las de que y en un una por con para se del no su es al lo como más o pero sus le ha me si sin".split(),
}
