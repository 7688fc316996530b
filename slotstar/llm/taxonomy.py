"""Generalisation hierarchy for common English words that can act as quasi-identifiers."""

from collections.abc import Mapping

# Maps each class to its member words and subclasses.
_CLASS_MEMBERS = {
    "infection": "hepatitis hiv influenza malaria measles pneumonia syphilis tuberculosis",
    "cancer": "carcinoma leukaemia leukemia lymphoma melanoma sarcoma",
    "illness": "infection cancer anorexia arthritis asthma dementia depression diabetes epilepsy schizophrenia",
    "medicine": "antibiotic antidepressant insulin lithium methadone morphine penicillin",
    "treatment": "medicine chemotherapy dialysis psychotherapy radiotherapy surgery transplant",
    "doctor": "cardiologist dentist neurologist oncologist paediatrician psychiatrist surgeon",
    "lawyer": "attorney barrister notary prosecutor solicitor",
    "teacher": "headmaster lecturer professor tutor",
    "official": "ambassador governor magistrate mayor senator sheriff",
    "artisan": "baker blacksmith butcher carpenter electrician locksmith plumber tailor",
    "worker": "doctor lawyer teacher official artisan accountant architect farmer midwife nurse pilot",
    "parent": "father mother stepfather stepmother",
    "sibling": "brother sister twin",
    "spouse": "husband wife",
    "relative": "parent sibling spouse aunt cousin daughter grandfather grandmother nephew niece son uncle",
    "believer": "buddhist catholic christian hindu muslim protestant sikh",
    "person": "worker relative believer inmate orphan patient refugee veteran widow widower",
    "place of worship": "cathedral chapel church mosque synagogue temple",
    "institution": "barracks clinic college hospice hospital orphanage prison school university",
    "home": "apartment bungalow cottage farmhouse houseboat mansion villa",
    "building": "home castle factory hotel library lighthouse museum windmill",
    "city": "amsterdam berlin chicago london madrid paris rome sydney tokyo toronto",
    "country": "australia brazil canada china france germany india italy japan mexico netherlands spain",
    "place": "building city country institution harbour island village",
    "vehicle": "bicycle car lorry motorcycle tractor truck van yacht",
    "day": "monday tuesday wednesday thursday friday saturday sunday",
}

# Maps each word to its parent class.
HYPERNYMS = {
    member: name
    for name, members in _CLASS_MEMBERS.items()
    for member in members.split()
}


def build_ancestor_map(hypernyms: Mapping[str, str]) -> dict[str, list[str]]:
    """Map each word to its ancestor classes, from most to least specific."""
    ancestors_by_word = {word: [] for word in hypernyms}
    for word, ancestors in ancestors_by_word.items():
        while (word := hypernyms.get(word)) is not None:
            if word in ancestors:
                raise ValueError(f"The class {word!r} is broader than itself.")
            ancestors.append(word)
    return ancestors_by_word
