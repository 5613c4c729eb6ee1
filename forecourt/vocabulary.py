"""Business vocabulary of the stations (values the data and users rely on)."""

from __future__ import annotations

# Account roles and their display labels.
ROLE_EMPLOYEE = "employe"
ROLE_MANAGER = "manager"
ROLE_ADMIN = "admin"
ROLE_LABELS = {
    "employe": "Employé",
    "manager": "Manager",
    "admin": "Administrateur",
}
ROLES = tuple(ROLE_LABELS)
SUPERVISOR_ROLES = (ROLE_MANAGER, ROLE_ADMIN)

# Account status labels.
STATUS_ACTIVE = "Actif"
STATUS_INACTIVE = "Inactif"

# Official loss motives; 'Autre' is the default for a missing motive.
LOSS_MOTIVES = ("Péremption", "Casse", "Vol", "Autre")
DEFAULT_MOTIVE = "Autre"

# Training progress statuses, passing score and the starting percent per
# module position.
TRAINING_NOT_STARTED = "Non commencé"
TRAINING_IN_PROGRESS = "En cours"
TRAINING_DONE = "Terminé"
PASSING_SCORE = 70
FAILED_ATTEMPT_PERCENT = 50
START_PERCENT_BY_SORT_ORDER = {1: 80, 2: 35}

# Quiz answer options.
QUIZ_OPTIONS = ("A", "B", "C")

# Clock-tap types and their labels.
ARRIVAL = "arrivee"
DEPARTURE = "depart"
ATTENDANCE_LABELS = {"arrivee": "Arrivée", "depart": "Départ"}

# Task states shown on task lists.
STATE_DONE = "Complétée"
STATE_LATE = "En retard"
STATE_TODO = "À faire"
DEFAULT_DUE_TIME = "18:00"
DEFAULT_DUE_SECONDS = 18 * 3600
DEFAULT_FREQUENCY = "Quotidienne"

# Manager dashboard alert lines.
ALERT_LATE_TASKS = "{n} tâche(s) en retard"
ALERT_NO_LATE_TASK = "Aucune tâche en retard"
ALERT_LOSS_FOLLOW_UP = "Suivi des pertes disponible"

# Default unit of a catalogue entry.
DEFAULT_UNIT = "unité"

# Loss export: output column and its French header, in file order.
LOSS_EXPORT_HEADERS = (
    ("date", "Date"),
    ("produit", "Produit"),
    ("categorie", "Catégorie"),
    ("quantite", "Quantité"),
    ("motif", "Motif"),
    ("valeur", "Valeur"),
    ("declare_par", "Déclaré par"),
    ("commentaire", "Commentaire"),
)

# Attendance export, likewise.
ATTENDANCE_EXPORT_HEADERS = (("date", "Date"), ("heure", "Heure"), ("employe", "Employé"), ("type", "Type"))
