"""Word lists and weights used by the text and image rules.

The values are part of the product's observable behaviour (reports count
these exact words), so they are stated here once, in their natural order.
Matching is always a case-insensitive substring test on the message text.
"""

# Medical entity words, reported in this order when present in a message.
MEDICAL_ENTITIES = [
    "covid", "vaccine", "symptom", "treatment", "diagnosis", "patient",
    "hospital", "doctor", "medicine", "disease", "infection", "fever",
    "cough", "headache", "pain", "emergency", "urgent", "critical",
]

# Sentiment words: +0.1 per positive word present, -0.1 per negative word.
POSITIVE_WORDS = ["good", "better", "improved", "recovered", "healthy"]
NEGATIVE_WORDS = ["bad", "worse", "sick", "pain", "emergency", "critical"]

# Urgency tiers: any high word gives 'high', else any medium word 'medium'.
HIGH_URGENCY_WORDS = ["emergency", "urgent", "critical"]
MEDIUM_URGENCY_WORDS = ["urgent", "important"]

# Product categories for mention reports, in report order.
PRODUCT_CATEGORIES = {
    "Medical Product": ["medicine", "drug", "pill", "tablet", "syrup", "injection"],
    "Pain Relief": ["paracetamol", "ibuprofen", "aspirin", "pain"],
    "Antibiotics": ["antibiotic", "amoxicillin", "penicillin"],
}

# Medical relevance weight of detector classes; other classes weigh nothing.
OBJECT_WEIGHTS = {
    "person": 1.0, "bottle": 0.8, "cup": 0.6, "bowl": 0.5, "knife": 0.9,
    "spoon": 0.7, "fork": 0.7, "cell phone": 0.3, "laptop": 0.4,
    "book": 0.8, "clock": 0.2, "scissors": 0.9, "toothbrush": 0.9,
}

# Media types that count as an image in the staging model.
IMAGE_MEDIA_TYPES = ["MessageMediaPhoto", "MessageMediaDocument"]
PHOTO_MEDIA_TYPE = "MessageMediaPhoto"

# Image file extensions accepted by the detection job (any letter case).
IMAGE_EXTENSIONS = ["jpg", "jpeg", "png", "gif"]
