"""Customer and account rules in bulk: sign-up checks, default addresses,
login resolution and registration conflicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions import is_blank
from shoplake.operators.common import keep_first
from shoplake.session import ensure_checkpoint_dir

# One '@', no white space of any alphabet, a non-empty local part and a dot inside the domain; \z also refuses a
# line break at the end.
EMAIL_PATTERN = r"(?U)\A[^@\s]+@[^@\s]+\.[^@\s]+\z"


PROFILE_FIELDS = ["FirstName", "LastName", "PhoneNumber"]


def _normalized_email() -> Column:
    return F.lower(F.trim("Email"))


def _email_error() -> Column:
    return F.when(~F.coalesce(_normalized_email().rlike(EMAIL_PATTERN), F.lit(False)), F.lit("invalid_email"))


def _profile_error() -> Column:
    """The first rule that names or phone number break, else null."""
    return (F.when(is_blank("FirstName"), F.lit("blank_first_name"))
             .when(is_blank("LastName"), F.lit("blank_last_name"))
             .when((F.length("FirstName") > 100) | (F.length("LastName") > 100), F.lit("name_too_long"))
             .when(F.length("PhoneNumber") > 20, F.lit("phone_too_long")))


def onboard_customers(signups: DataFrame) -> DataFrame:
    """Outcome of every sign-up in (CreatedAt, Id) order; the first failing check wins.

    A record passing the per-record checks is accepted exactly when no earlier
    such record has the same normalised email, so duplicates are found with
    one aggregate per email instead of a sequential pass.
    """
    rows = signups.select("Id", "CreatedAt", _normalized_email().alias("NormalizedEmail"),
                          F.coalesce(_email_error(), _profile_error()).alias("static"))
    first = (rows.where(F.col("static").isNull())
                 .groupBy("NormalizedEmail").agg(F.min(F.struct("CreatedAt", "Id")).alias("first")))
    j = rows.join(first, "NormalizedEmail", "left")
    dup = F.col("static").isNull() & (F.col("first.Id") != F.col("Id"))
    reason = F.coalesce(F.col("static"), F.when(dup, F.lit("duplicate_email")))
    return j.select("Id", "NormalizedEmail", reason.isNull().alias("Accepted"), reason.alias("Reason"))


def apply_commands(customers: DataFrame, commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sign-ups and profile changes applied to a customer store in (At, Seq) order.

    Returns the updated store and the refused commands with their reasons. A
    sign-up is refused if its id or email belongs to a stored customer or to an
    earlier sign-up that passed the field checks, so the first of each decides
    and no replay is needed. A change of profile needs a customer who is there
    at that moment; the last accepted one gives the names and the phone number.
    """
    ensure_checkpoint_dir(customers.sparkSession)
    create = F.col("Action") == "Create"
    sent = commands.select(
        "Seq", "At", F.struct("At", "Seq").alias("Moment"), "CustomerId", "Action", *PROFILE_FIELDS,
        _normalized_email().alias("NormalizedEmail"),
        F.coalesce(F.when(create, _email_error()), _profile_error()).alias("Reason"))
    passed = sent.where(F.col("Reason").isNull())

    signups = passed.where(create)
    first_of_id = signups.groupBy("CustomerId").agg(F.min("Moment").alias("FirstOfId"))
    first_of_email = signups.groupBy("NormalizedEmail").agg(F.min("Moment").alias("FirstOfEmail"))
    stored = customers.select(F.col("Id").alias("CustomerId"), F.lit(True).alias("Stored")).distinct()
    taken = customers.select(_normalized_email().alias("NormalizedEmail"), F.lit(True).alias("Taken")).distinct()
    judged = (signups.join(first_of_id, "CustomerId").join(stored, "CustomerId", "left")
              .join(first_of_email, "NormalizedEmail").join(taken, "NormalizedEmail", "left")
              .withColumn("Reason", F.when(F.col("Stored") | (F.col("Moment") != F.col("FirstOfId")), "known_id")
                                     .when(F.col("Taken") | (F.col("Moment") != F.col("FirstOfEmail")), "known_email"))
              .select(*sent.columns).checkpoint())
    added = judged.where(F.col("Reason").isNull())

    present = stored.withColumn("Since", F.lit(None).cast(sent.schema["Moment"].dataType)).unionByName(
        added.select("CustomerId", F.lit(True).alias("Stored"), F.col("Moment").alias("Since")))
    absent = F.col("Stored").isNull() | (F.col("Moment") < F.col("Since"))
    changes = (passed.where(F.col("Action") == "Update").join(present, "CustomerId", "left")
               .withColumn("Reason", F.when(absent, "unknown_customer")).select(*sent.columns))
    latest = (changes.where(F.col("Reason").isNull()).groupBy(F.col("CustomerId").alias("Id"))
              .agg(F.max(F.struct("Moment", *PROFILE_FIELDS)).alias("Change")))

    columns = ["Id", "Email", *PROFILE_FIELDS, "Addresses", "CreatedAt", "UpdatedAt", "IsActive"]
    new = added.select(F.col("CustomerId").alias("Id"), F.col("NormalizedEmail").alias("Email"), *PROFILE_FIELDS,
                       F.array().cast(customers.schema["Addresses"].dataType).alias("Addresses"),
                       F.col("At").alias("CreatedAt"), F.col("At").alias("UpdatedAt"), F.lit(True).alias("IsActive"))
    changed = F.col("Change").isNotNull()
    updated = (customers.select(*columns).unionByName(new).join(latest, "Id", "left")
               .withColumns({name: F.when(changed, F.col(f"Change.{name}")).otherwise(F.col(name))
                             for name in PROFILE_FIELDS})
               .withColumn("UpdatedAt", F.when(changed, F.col("Change.Moment.At")).otherwise(F.col("UpdatedAt")))
               .select(*columns))
    refused = (sent.where(F.col("Reason").isNotNull()).unionByName(judged.where(F.col("Reason").isNotNull()))
               .unionByName(changes.where(F.col("Reason").isNotNull()))
               .select("Seq", "At", "CustomerId", "Action", "Reason"))
    return updated, refused


def default_addresses(customers: DataFrame) -> DataFrame:
    """Default address per customer, picked inside each row's address list (no shuffle)."""
    valid = F.filter(F.coalesce("Addresses", F.array()),
                     lambda a: ~(is_blank(a["Street"]) | is_blank(a["City"]) | is_blank(a["PostalCode"])
                                 | is_blank(a["Country"])))
    flagged = F.filter(valid, lambda a: F.coalesce(a["IsDefault"], F.lit(False)))
    chosen = F.when(F.size(flagged) > 0, F.element_at(flagged, -1)).otherwise(valid[0])
    rows = customers.select(F.col("Id").alias("CustomerId"), valid.alias("v"), chosen.alias("d"))
    return (rows.where(F.size("v") > 0)
                .select("CustomerId", F.col("d.Id").alias("AddressId"), F.col("d.City").alias("City"),
                        F.col("d.Country").alias("Country"), F.size("v").cast("int").alias("ValidAddresses")))


def _first_account(users: DataFrame, by: str) -> DataFrame:
    return keep_first(users.withColumn("_k", F.lower(by)), ["_k"], ["CreatedAt", "Id"], ["Id"])


def resolve_users(keys: DataFrame, users: DataFrame) -> DataFrame:
    """Account for each login key: by email ignoring case, else by username."""
    k = keys.select(F.col("LoginKey")).where(F.col("LoginKey").isNotNull()).distinct() \
            .withColumn("_k", F.lower("LoginKey"))
    by_email = _first_account(users, "Email").select("_k", F.col("Id").alias("_e"))
    by_name = _first_account(users, "Username").select("_k", F.col("Id").alias("_u"))
    j = k.join(by_email, "_k", "left").join(by_name, "_k", "left")
    return j.select("LoginKey", F.coalesce("_e", "_u").alias("UserId"),
                    F.when(F.col("_e").isNotNull(), F.lit("email"))
                     .when(F.col("_u").isNotNull(), F.lit("username")).alias("MatchedBy"))


def user_conflicts(users: DataFrame) -> DataFrame:
    """Accounts whose email, else username, matches an earlier account's, ignoring case."""
    base = users.select("Id", "CreatedAt", F.lower("Email").alias("_em"), F.lower("Username").alias("_un"))
    first_e = _first_account(users, "Email").select(F.col("_k").alias("_em"), F.col("Id").alias("_fe"))
    first_u = _first_account(users, "Username").select(F.col("_k").alias("_un"), F.col("Id").alias("_fu"))
    j = base.join(first_e, "_em", "left").join(first_u, "_un", "left")
    email_clash = F.col("_fe").isNotNull() & (F.col("_fe") != F.col("Id"))
    name_clash = F.col("_fu").isNotNull() & (F.col("_fu") != F.col("Id"))
    reason = F.when(email_clash, F.lit("email")).when(name_clash, F.lit("username"))
    other = F.when(email_clash, F.col("_fe")).when(name_clash, F.col("_fu"))
    return j.select("Id", reason.alias("Reason"), other.alias("ConflictWith")).where(F.col("Reason").isNotNull())


def churn_scores(orders: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """How likely each customer who has ordered is not to order again, from 0 to 1.

    A customer's typical gap is the mean time between their orders, with one
    gap of the shop's average added so that few orders say little. The score is
    the share of gaps that would have ended by ``as_of`` if orders came at random
    at that rate. Closed accounts score 1.
    """
    days = lambda start, end: (F.unix_micros(end) - F.unix_micros(start)) / 86_400_000_000
    placed = (orders.where(F.col("CreatedAt") <= F.lit(as_of)).groupBy("CustomerId")
              .agg(F.count("*").alias("Orders"), F.min("CreatedAt").alias("first"),
                   F.max("CreatedAt").alias("LastOrderAt")))
    span = days(F.col("first"), F.col("LastOrderAt"))
    usual = placed.agg(F.coalesce(F.try_divide(F.sum(span), F.sum(F.col("Orders") - 1)), F.lit(30.0))).scalar()
    closed = customers.where("not IsActive").select(F.col("Id").alias("CustomerId"), F.lit(True).alias("closed"))
    scored = placed.join(closed, "CustomerId", "left").select(
        "CustomerId", "Orders", "LastOrderAt", "closed",
        days(F.col("LastOrderAt"), F.lit(as_of).cast("timestamp")).alias("DaysSinceLastOrder"),
        ((span + usual) / F.col("Orders")).alias("TypicalGapDays"))
    left = 1 - F.exp(-F.try_divide("DaysSinceLastOrder", "TypicalGapDays"))
    return scored.select("CustomerId", "Orders", "LastOrderAt", "DaysSinceLastOrder", "TypicalGapDays",
                         F.when(F.col("closed"), 1.0).otherwise(F.coalesce(left, F.lit(1.0))).alias("ChurnScore"))


def customer_export(customers: DataFrame, records: dict[str, tuple[DataFrame, str, str]], env: DataFrame) -> DataFrame:
    """Everything stored about each customer, one row per record: CustomerId, Source, RecordId, At and Record.

    ``records`` names the tables to search, each with its customer and record id
    columns, and ``env`` holds the stream's envelopes. Record is the row as JSON,
    or an envelope's payload as it came. Records of unknown customers are left out.
    """
    found = env.select(F.get_json_object("Data", "$.CustomerId").alias("CustomerId"), F.lit("event").alias("Source"),
                       F.concat_ws("-", "PartitionId", "SequenceNumber").alias("RecordId"),
                       F.col("EventTime").alias("At"), F.col("Data").alias("Record"))
    for source, (table, customer, record) in records.items():
        at = "At" if "At" in table.columns else "CreatedAt"
        found = found.unionByName(table.select(
            F.col(customer).alias("CustomerId"), F.lit(source).alias("Source"), F.col(record).cast("string").alias("RecordId"),
            F.col(at).alias("At"), F.to_json(F.struct("*")).alias("Record")))
    return found.join(customers.select(F.col("Id").alias("CustomerId")), "CustomerId", "left_semi")
